select distinct p.pco_person_id, u.es_user_id
from stage_people as p
join stage_contacts as c using (pco_person_id)
join named_users as u on u.email = @norm(c.email_address)
where c.type = 'Email' and c.is_primary and not c.is_blocked and u.email <> ''
