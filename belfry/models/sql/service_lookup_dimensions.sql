select
    type,
    id,
    @attr(name) as name,
    @attr(frequency) as frequency,
    @bigint(sequence) as sequence,
    @boolean(enable_services_integration) as enable_services_integration,
    @boolean(pre_select_enabled) as pre_select_enabled,
    @boolean(location_times_enabled) as location_times_enabled,
    @attr(integration_key) as integration_key,
    @attr(last_plan_from) as last_plan_from,
    @link(service_type) as pco_service_type_id,
    @boolean(rehearsal_team) as is_rehearsal_team,
    @attr(schedule_to) as schedule_to,
    @attr(default_status) as default_status,
    @boolean(secure_team) as is_secure_team,
    @boolean(assigned_directly) as assigned_directly,
    @timestamp(archived_at) as archived_at,
    @timestamp(deleted_at) as deleted_at,
    @timestamp(created_at) as created_at,
    updated_at
from current_resources
where source_table = 'pco_lookups' and type in ('Event', 'ServiceType', 'Team')
