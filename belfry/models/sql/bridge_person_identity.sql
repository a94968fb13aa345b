with by_name as (
    select
        p.pco_person_id,
        u.es_user_id,
        (p.namesakes = 1)::int + (u.namesakes = 1)::int as rarity,
        exists (
            select 1 from dim_campus as c
            where c.pco_campus_id = p.pco_campus_id and contains(u.site, c.es_location_id)
        ) as campus_match
    from named_people as p
    join named_users as u using (first_key, last_key)
    anti join email_pairs as e on e.pco_person_id = p.pco_person_id
    anti join email_pairs as f on f.es_user_id = u.es_user_id
),
pairs as (
    select
        pco_person_id, es_user_id, 'name' as match_method,
        ['ambiguous', 'likely', 'exact', 'exact'][1 + rarity + campus_match::int] as grade,
        campus_match
    from by_name
    union all
    select pco_person_id, es_user_id, 'email', 'exact', null from email_pairs
)
select
    pco_person_id, es_user_id, p.first_name as pco_first_name, p.last_name as pco_last_name,
    u.first_name as es_first_name, u.last_name as es_last_name,
    if(match_method = 'email', u.email, null) as pco_email, u.email as es_email,
    u.site as es_site_ids, match_method, pairs.grade as match_confidence, campus_match
from pairs
join named_people as p using (pco_person_id)
join named_users as u using (es_user_id)
