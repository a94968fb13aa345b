with resubmitted as (
    select
        village_id,
        gathering_date,
        count(*) as submission_count,
        last(submission_id order by submitted_at nulls first, submission_id) as latest_submission_id
    from valid_forms
    group by all
    having count(*) > 1
)
select *, union_attendees - latest_attendees as lost_attendees
from (
    select
        r.*,
        g.attendee_count as union_attendees,
        (
            select count(distinct person_local_id) from listings
            where submission_id = latest_submission_id
        ) as latest_attendees
    from resubmitted as r
    join fact_village_gathering as g using (village_id, gathering_date)
)
