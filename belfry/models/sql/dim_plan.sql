select
    id as pco_plan_id,
    @link(service_type) as pco_service_type_id,
    @attr(title) as title,
    @attr(series_title) as series_title,
    @attr(dates) as dates,
    @attr(short_dates) as short_dates,
    @timestamp(sort_date) as sort_date,
    @timestamp(last_time_at) as last_time_at,
    @bigint(items_count) as items_count,
    @bigint(plan_people_count) as plan_people_count,
    @bigint(needed_positions_count) as needed_positions_count,
    @bigint(service_time_count) as service_time_count,
    @bigint(rehearsal_time_count) as rehearsal_time_count,
    @bigint(total_length) as total_length,
    @boolean(multi_day) as is_multi_day,
    @boolean(public) as is_public,
    @attr(plan_url) as plan_url,
    @timestamp(created_at) as created_at,
    updated_at
from current_resources
where source_table = 'pco_activity' and type = 'Plan'
