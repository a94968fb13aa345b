select * exclude (is_kept) from church_rows
