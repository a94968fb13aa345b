with wanted as (
    select lower(first_name) as wanted_first, lower(last_name) as wanted_last
    from dim_person
    where first_name <> '' and last_name <> ''
    group by wanted_first, wanted_last
    order by count(*) desc, wanted_first, wanted_last
    limit 1
)
select
    pco_person_id, es_user_id, primary_source, first_name, last_name, pco_email, es_email,
    pco_phone, pco_campus_id, es_match_method, es_match_confidence
from dim_person
join wanted on lower(first_name) = wanted_first and lower(last_name) = wanted_last
