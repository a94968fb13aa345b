select * exclude (is_kept) from submission_rows
