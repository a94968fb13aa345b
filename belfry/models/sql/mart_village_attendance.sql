select
    village_gathering_sk, village_id, church_code, church_sk, church_name, campus_name,
    pco_campus_id, village_name, leader_names, academic_year, village_status, gathering_date,
    gathering_week_start_date, gathering_iso_year, gathering_iso_week, gathering_type,
    activity_label, len(counts) as gathering_number, attendee_count, eligible_member_count,
    absent_count, attendance_rate, guest_count, dates[-2] as previous_gathering_date,
    gathering_date - dates[-2] as days_since_previous_gathering,
    counts[-2] as previous_attendee_count, attendee_count - counts[-2] as attendee_count_change,
    floor(list_sum(counts[-least(4, len(counts)):]) * 10 / least(4, len(counts)) + 0.5) / 10
        as attendee_count_4_gathering_avg,
    gathering_date = last_date as is_latest_gathering,
    date '2026-04-01' - last_date as days_since_village_last_gathering, submission_count,
    is_resubmitted, max_reported_attendee_count,
    (max_reported_attendee_count <> attendee_count) is true as differs_from_reported_headcount,
    last_submitted_by, last_submitted_at
from (
    select
        *,
        list(gathering_date) over so_far as dates,
        list(attendee_count) over so_far as counts,
        max(gathering_date) over (partition by village_id) as last_date
    from fact_village_gathering
    window so_far as (partition by village_id order by gathering_date)
)
