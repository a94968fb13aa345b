with counted as (
    select *, (
        select count(*) from stage_attendance_log as l
        where l.submission_id = s.submission_id and l.attended_flag
    ) as logged_attendee_count
    from submission_rows as s
    where is_kept
)
select
    submission_id, s.village_id, s.church_code, church_name, village_name, academic_year,
    pco_campus_id, gathering_date, gathering_type, activity_label, reported_attendee_count,
    logged_attendee_count,
    logged_attendee_count <> ifnull(reported_attendee_count, 0) as has_count_mismatch,
    guest_count, submitted_by, submitted_at, processed_at, status,
    row_number() over (gathering order by submitted_at nulls first, submission_id)
        as submission_seq,
    count(*) over gathering as submissions_for_gathering,
    submissions_for_gathering > 1 as is_resubmission
from counted as s
left join dim_village as v on v.village_id = s.village_id
window gathering as (partition by s.village_id, gathering_date)
