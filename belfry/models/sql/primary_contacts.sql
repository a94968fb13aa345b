with winners as (
    select * from stage_contacts
    where pco_person_id is not null and is_primary and if(type = 'Email', not is_blocked, true)
    qualify row_number() over (
        partition by pco_person_id, type order by updated_at desc nulls last, contact_id desc
    ) = 1
)
select
    pco_person_id, e.email_address as pco_email, p.phone_number as pco_phone,
    p.carrier as pco_phone_carrier, a.street_line_1 as pco_street, a.city as pco_city,
    a.state as pco_state, a.zip as pco_zip, a.country_name as pco_country
from (select distinct pco_person_id from winners)
left join (select * from winners where type = 'Email') as e using (pco_person_id)
left join (select * from winners where type = 'PhoneNumber') as p using (pco_person_id)
left join (select * from winners where type = 'Address') as a using (pco_person_id)
