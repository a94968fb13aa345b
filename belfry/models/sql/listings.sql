-- Each attended log row of a valid form, under the person's current id.
select
    f.village_id, f.church_code, f.gathering_date, f.submission_id, f.submitted_at,
    coalesce(r.current_person_local_id, l.person_local_id) as person_local_id,
    l.person_local_id as logged_id, l.person_name_at_submission as logged_name
from valid_forms as f
join stage_attendance_log as l using (submission_id)
left join resolve_roster_chains as r on r.person_local_id = l.person_local_id
where l.attended_flag
