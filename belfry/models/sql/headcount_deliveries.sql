-- Every delivery of a headcount, numbered from the newest version.
select
    id as pco_headcount_id,
    @link(attendance_type) as pco_attendance_type_id,
    @link(event_time) as pco_event_time_id,
    @bigint(total) as total,
    @timestamp(created_at) as created_at,
    updated_at,
    extracted_at,
    row_number() over (
        partition by id order by updated_at desc nulls last, extracted_at desc, raw_id desc
    ) as age
from resource_deliveries
where source_table = 'pco_activity' and type = 'Headcount'
