with ordered as (
    select *, row_number() over (
        order by submitted_at nulls first, submission_id, logged_id, logged_name nulls first
    ) as n
    from listings
)
select
    village_id,
    first(church_code order by n) as church_code,
    gathering_date,
    person_local_id,
    count(distinct submission_id) as source_submission_count,
    min(submitted_at) as first_submitted_at,
    arg_min(logged_id, n) as submitted_person_local_id,
    arg_max(logged_name, n) filter (logged_name is not null) as person_name_at_submission,
    arg_min(submission_id, n) as first_submission_id
from ordered
group by village_id, gathering_date, person_local_id
