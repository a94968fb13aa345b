with deliveries as (
    select source_table, type as stream_name, id, extracted_at from resource_deliveries
    union all select 'es_users', 'users', id::varchar, extracted_at from es_users
    union all select 'es_catalog', feed, id::varchar, extracted_at from es_catalog
    union all select 'es_locations', 'locations', id, extracted_at from es_locations
)
select
    source_table,
    stream_name,
    count(*) as row_count,
    count(distinct id) as record_count,
    max(extracted_at) as last_extracted_at,
    floor((epoch(timestamptz '2026-04-01 13:00:00Z') - epoch(last_extracted_at)) / 3600)::bigint
        as age_hours,
    age_hours >= 24 as is_stale
from deliveries
group by source_table, stream_name
