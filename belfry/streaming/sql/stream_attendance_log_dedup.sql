select distinct submission_id, person_local_id from stage_attendance_log where attended_flag
