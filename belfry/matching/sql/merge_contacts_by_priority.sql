with both_systems as (
    select
        pco_person_id,
        es_user_id,
        [lower(@text(pco_email)), lower(@text(u.username))] as emails,
        [@text(pco_phone), @text(u.phone)] as phones,
        [@text(pco_city), @text(pco_state), @text(pco_zip)] as own_place,
        [@text(u.city), @text(u.state_province), @text(u.zip_postal_code)] as user_place,
        if(list_count(own_place) > 0, own_place, user_place) as place
    from dim_person
    left join stage_es_users as u using (es_user_id)
)
select
    pco_person_id,
    es_user_id,
    coalesce(emails[1], emails[2]) as email,
    case email when emails[1] then 'pco' when emails[2] then 'es' end as email_source,
    coalesce(phones[1], phones[2]) as phone,
    case phone when phones[1] then 'pco' when phones[2] then 'es' end as phone_source,
    place[1] as city,
    place[2] as state,
    place[3] as zip,
    case when list_count(own_place) > 0 then 'pco' when list_count(user_place) > 0 then 'es' end
        as address_source
from both_systems
