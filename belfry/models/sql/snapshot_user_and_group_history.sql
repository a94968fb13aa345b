with deliveries as (
    select 'user' as entity, id, lastupdated, belief_status as tracked_value, extracted_at, raw_id
    from es_users
    union all
    select 'group', id, lastupdated, leader, extracted_at, raw_id
    from es_catalog
    where feed = 'groups'
),
readings as (
    select distinct on (entity, id, lastupdated) *
    from deliveries
    where lastupdated is not null
    order by extracted_at desc, raw_id desc
),
changes as (
    select * from readings
    window w as (partition by entity, id order by lastupdated)
    qualify row_number() over w = 1 or tracked_value is distinct from lag(tracked_value) over w
)
select
    entity, id, row_number() over w as version, tracked_value, lastupdated as valid_from,
    lead(lastupdated) over w as valid_to, valid_to is null as is_current
from changes
window w as (partition by entity, id order by lastupdated)
