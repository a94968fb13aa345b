select
    id as pco_check_in_event_id, name as event_name, frequency, enable_services_integration,
    pre_select_enabled, location_times_enabled, integration_key, archived_at, created_at, updated_at
from service_lookup_dimensions
where type = 'Event'
