select @text(submission_id) as submission_id, @text(person_local_id) as person_local_id,
    count(*) as row_count
from sheet_attendance_log as s
where @text(s.submission_id) is not null and @text(s.person_local_id) is not null
group by all
having row_count > 1
