select
    id as pco_check_in_id,
    @link(person) as pco_person_id,
    @link(event) as pco_event_id,
    @link(event_period) as pco_event_period_id,
    @attr(first_name) as first_name,
    @attr(last_name) as last_name,
    @attr(kind) as kind,
    @bigint(number) as check_in_number,
    @boolean(one_time_guest) as is_one_time_guest,
    @timestamp(confirmed_at) as confirmed_at,
    @timestamp(checked_out_at) as checked_out_at,
    @timestamp(created_at) as created_at,
    updated_at
from current_resources
where source_table = 'pco_activity' and type = 'CheckIn'
