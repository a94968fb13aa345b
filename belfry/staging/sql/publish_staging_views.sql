select
    church_code,
    status,
    count(*) as forms,
    count(distinct village_id) as villages,
    sum((
        select count(*) from stage_attendance_log as l
        where l.submission_id = s.submission_id and l.attended_flag
    ))::bigint as logged_rows,
    max(submitted_at) as last_submitted_at
from stage_submissions as s
group by church_code, status
