with ordered as (
    select *, row_number() over (order by submitted_at nulls first, submission_id) as n
    from valid_forms
),
reported as (
    select
        village_id,
        gathering_date,
        arg_max(church_code, n) filter (church_code is not null) as church_code,
        arg_max(gathering_type, n) filter (gathering_type is not null) as gathering_type,
        arg_max(activity_label, n) filter (activity_label is not null) as activity_label,
        arg_max(submitted_by, n) filter (submitted_by is not null) as last_submitted_by,
        count(*) as submission_count,
        sum(guest_count)::bigint as guest_count,
        max(reported_attendee_count) as max_reported_attendee_count,
        min(submitted_at) as first_submitted_at,
        max(submitted_at) as last_submitted_at
    from ordered
    group by village_id, gathering_date
),
counted as (
    select
        *,
        (
            select count(*) from resolve_attendance as a
            where a.village_id = g.village_id and a.gathering_date = g.gathering_date
        ) as attendee_count,
        (
            select count(*) from expected_members as e
            where e.village_id = g.village_id and e.gathering_date = g.gathering_date
        ) as eligible_member_count
    from reported as g
)
select
    md5(village_id || '|' || gathering_date) as village_gathering_sk, village_id, g.church_code,
    church_sk, church_name, village_name, leader_names, academic_year, pco_campus_id, campus_name,
    village_status, gathering_date, isoyear(gathering_date) as gathering_iso_year,
    week(gathering_date) as gathering_iso_week,
    date_trunc('week', gathering_date)::date as gathering_week_start_date, gathering_type,
    activity_label, attendee_count, eligible_member_count,
    eligible_member_count - attendee_count as absent_count,
    attendee_count / nullif(eligible_member_count, 0) as attendance_rate, guest_count,
    max_reported_attendee_count, submission_count, submission_count > 1 as is_resubmitted,
    first_submitted_at, last_submitted_at, last_submitted_by
from counted as g
left join dim_village using (village_id)
