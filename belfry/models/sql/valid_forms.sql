select * from submission_rows
where is_kept and status = 'processed' and village_id is not null and gathering_date is not null
