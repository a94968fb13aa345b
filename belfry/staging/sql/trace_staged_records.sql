with delivered as (
    select
        source_table, type as stream_name, id as record_id, raw_id, extracted_at, generation,
        updated_at
    from resource_deliveries
    semi join declared_fields using (source_table, type)
    union all
    select 'es_users', 'users', id::varchar, raw_id, extracted_at, generation, lastupdated
    from es_users
    union all
    select 'es_locations', 'locations', id, raw_id, extracted_at, generation, lastupdated
    from es_locations
    union all
    select 'es_catalog', feed, id::varchar, raw_id, extracted_at, generation, lastupdated
    from es_catalog
    where feed in ('groups', 'teams', 'courses', 'events')
)
select
    *,
    count(*) over record as deliveries,
    min(extracted_at) over record as first_extracted_at,
    rank() over (record order by extracted_at desc) - 1 as later_deliveries
from delivered
window record as (partition by source_table, stream_name, record_id)
qualify row_number() over (
    record order by updated_at desc nulls last, extracted_at desc, raw_id desc
) = 1
