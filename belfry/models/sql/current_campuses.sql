select
    id as pco_campus_id,
    @attr(name) as campus_name,
    @attr(city) as city,
    @attr(state) as state,
    @attr(country) as country,
    @attr(street) as street,
    @attr(zip) as zip,
    @attr(phone_number) as phone_number,
    @attr(contact_email_address) as contact_email,
    @attr(website) as website,
    @attr(time_zone) as time_zone,
    @double(latitude) as latitude,
    @double(longitude) as longitude,
    @boolean(church_center_enabled) as church_center_enabled,
    @timestamp(created_at) as created_at,
    updated_at
from current_resources
where source_table = 'pco_lookups' and type = 'Campus'
