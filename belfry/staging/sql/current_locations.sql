-- The current delivery of each location.
select * from es_locations
qualify row_number() over (
    partition by id order by lastupdated desc nulls last, extracted_at desc, raw_id desc
) = 1
