with deliveries as (
    select *, (extracted_at >= timestamptz '2026-02-01 00:00:00Z')::int
        + (extracted_at >= timestamptz '2026-03-01 00:00:00Z')::int + 1 as sync
    from resource_deliveries
    where source_table = 'pco_people'
),
taken as (
    select * from (
        select *, (
            select max(e.updated_at) from deliveries as e where e.type = d.type and e.sync < d.sync
        ) as mark
        from deliveries as d
    )
    where mark is null or updated_at >= mark
)
select distinct on (type, id) type, id, raw_id, updated_at, extracted_at
from taken
order by updated_at desc nulls last, extracted_at desc, raw_id desc
