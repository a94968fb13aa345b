select
    pco_check_in_id,
    if(c.pco_person_id is null, 'no_person', 'unknown_person') as reason,
    c.first_name,
    c.last_name,
    c.created_at,
    count(p.pco_person_id) as candidate_count,
    if(count(p.pco_person_id) = 1, max(p.pco_person_id), null) as suggested_person_id
from (select * from fact_check_ins anti join stage_people using (pco_person_id)) as c
left join named_people as p
    on p.first_key = lower(@text(c.first_name)) and p.last_key = lower(@text(c.last_name))
group by all
