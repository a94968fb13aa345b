select
    id as pco_service_type_id, name as service_type_name, frequency, sequence, last_plan_from,
    archived_at, deleted_at, created_at, updated_at
from service_lookup_dimensions
where type = 'ServiceType'
