select
    church_code,
    count(gathering_date) as gatherings,
    count(distinct village_id) as villages_meeting,
    ifnull(sum(attendee_count), 0)::bigint as attendees,
    ifnull(sum(eligible_member_count), 0)::bigint as eligible,
    count(engagement_status) as members,
    count(*) filter (engagement_status = 'drifting') as drifting_members
from (
    select * from mart_village_attendance
    union all by name
    select church_code, engagement_status from mart_member_engagement
)
group by church_code
