with items as (select es_group_id, unnest(string_split(sites, ',')) as item from dim_group)
select
    pco_campus_id, es_location_id, campus_name, city, state, phone_number, contact_email, website,
    time_zone,
    (select count(distinct es_group_id) from items where @trim(item) = es_location_id)
        as group_count
from dim_campus
