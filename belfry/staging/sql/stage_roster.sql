select * exclude (is_kept) from roster_rows
