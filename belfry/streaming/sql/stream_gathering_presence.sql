select
    s.village_id,
    s.gathering_date,
    count(distinct s.submission_id) as submission_count,
    count(distinct coalesce(r.current_person_local_id, l.person_local_id)) as attendee_count
from stage_submissions as s
left join stage_attendance_log as l on l.submission_id = s.submission_id and l.attended_flag
left join resolve_roster_chains as r on r.person_local_id = l.person_local_id
where s.status = 'processed' and s.village_id is not null and s.gathering_date is not null
group by all
