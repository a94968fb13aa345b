select
    id as pco_service_team_id, pco_service_type_id, name as team_name, is_rehearsal_team, sequence,
    schedule_to, default_status, is_secure_team, assigned_directly, archived_at, deleted_at,
    created_at, updated_at
from service_lookup_dimensions
where type = 'Team'
