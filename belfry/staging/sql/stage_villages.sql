select * exclude (is_kept) from village_rows
