select
    campus_name,
    gathering_week_start_date,
    count(distinct village_id) as villages_meeting,
    sum(attendee_count)::bigint as attendees,
    attendees / nullif(sum(eligible_member_count), 0) as attendance_rate
from fact_village_gathering
group by campus_name, gathering_week_start_date
