select
    pco_person_id, es_user_id, pco_first_name, pco_last_name, es_first_name, es_last_name,
    p.namesakes as pco_count, u.namesakes as es_count
from bridge_person_identity
join named_people as p using (pco_person_id)
join named_users as u using (es_user_id)
where match_confidence = 'ambiguous'
