select
    @text(s.submission_id) as submission_id,
    @text(s.village_id) as village_id,
    @text(s.person_local_id) as person_local_id,
    @text(s.person_name) as person_name_at_submission,
    coalesce(@count(s.attended_flag) = 1, false) as attended_flag,
    @sheet_time(s.loaded_at) as loaded_at
from sheet_attendance_log as s
where @text(s.submission_id) is not null and @text(s.person_local_id) is not null
