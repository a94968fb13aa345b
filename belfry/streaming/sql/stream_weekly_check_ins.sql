select
    date_trunc('week', @utc_date(created_at))::date as week_start,
    pco_event_id,
    count(distinct id) as check_ins,
    min(created_at) as first_check_in_at,
    max(created_at) as last_check_in_at
from (
    select id, @link(event) as pco_event_id, @timestamp(created_at) as created_at
    from resource_deliveries
    where source_table = 'pco_activity' and type = 'CheckIn'
)
where created_at is not null
group by all
