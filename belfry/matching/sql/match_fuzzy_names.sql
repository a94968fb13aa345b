select
    pco_person_id,
    es_user_id,
    if(p.last_key = u.last_key and u.first_key = @norm(p.nickname), 'nickname', 'spelling')
        as match_method,
    @edits(p.first_key, u.first_key) as first_distance,
    @edits(p.last_key, u.last_key) as last_distance
from (select * from named_people anti join bridge_person_identity using (pco_person_id)) as p
join (select * from named_users anti join bridge_person_identity using (es_user_id)) as u
    on p.first_key = u.first_key or p.last_key = u.last_key
where p.first_key <> '' and p.last_key <> '' and u.first_key <> '' and u.last_key <> ''
    and (match_method = 'nickname' or first_distance + last_distance in (1, 2))
