select
    type,
    id as contact_id,
    @link(person) as pco_person_id,
    @boolean(primary) as is_primary,
    @attr(location) as location,
    @attr(address) as email_address,
    @boolean(blocked) as is_blocked,
    @attr(number) as phone_number,
    @attr(e164) as phone_e164,
    @attr(national) as phone_national,
    @attr(international) as phone_international,
    @attr(carrier) as carrier,
    @attr(street_line_1) as street_line_1,
    @attr(street_line_2) as street_line_2,
    @attr(city) as city,
    @attr(state) as state,
    @attr(zip) as zip,
    @attr(country_code) as country_code,
    @attr(country_name) as country_name,
    @timestamp(created_at) as created_at,
    updated_at
from current_resources
where source_table = 'pco_people' and type in ('Email', 'PhoneNumber', 'Address')
