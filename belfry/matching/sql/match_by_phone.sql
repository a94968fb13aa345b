with person_numbers as (
    select distinct pco_person_id, regexp_replace(phone_number, '\D', '', 'g')[-10:] as phone_key
    from stage_contacts
    semi join stage_people using (pco_person_id)
    anti join email_pairs using (pco_person_id)
    where type = 'PhoneNumber'
),
user_numbers as (
    select es_user_id, regexp_replace(phone, '\D', '', 'g')[-10:] as phone_key
    from stage_es_users
    anti join email_pairs using (es_user_id)
)
select
    pco_person_id, es_user_id, phone_key,
    if(count(*) over (partition by phone_key) = 1, 'exact', 'ambiguous') as match_confidence
from person_numbers
join user_numbers using (phone_key)
where length(phone_key) = 10
