select
    church_code,
    count(*) as members,
    count(first_name_norm) as with_full_name,
    count(*) filter (m.pco_match_confidence = 'ambiguous') as ambiguous,
    count(m.pco_person_id) - ambiguous as linked,
    linked / members as coverage
from dim_village_member as m
join link_roster_to_people using (person_local_id)
where is_current
group by church_code
