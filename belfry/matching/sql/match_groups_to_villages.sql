-- Every group is compared with every village, as two lists of people.
with villages as (
    select village_id, list(distinct pco_person_id) as people
    from link_roster_to_people
    join resolve_roster_chains using (person_local_id)
    where pco_match_confidence in ('exact', 'likely')
    group by village_id
),
groups as (
    select
        es_group_id,
        count(distinct m.es_user_id) as group_users,
        count(distinct pco_person_id) as group_people,
        list(distinct pco_person_id) as people
    from dim_group
    left join exact_group_membership as m using (es_group_id)
    left join dim_person as p
        on p.es_user_id = m.es_user_id and es_match_confidence in ('exact', 'likely')
    group by es_group_id
)
select distinct on (es_group_id)
    es_group_id, group_users, group_people, village_id,
    len(v.people) as village_people,
    coalesce(len(list_intersect(g.people, v.people)), 0) as shared_people,
    shared_people / (group_people + village_people - shared_people) as overlap
from groups as g
left join villages as v on list_has_any(g.people, v.people)
order by shared_people desc, village_people, village_id
