select
    village_id, village_name, church_name, gathering_date, attendee_count, eligible_member_count,
    floor(attendee_count * 1000 / nullif(eligible_member_count, 0) + 0.5) / 1000 as rate,
    attendee_count_change, days_since_village_last_gathering
from mart_village_attendance
where is_latest_gathering
