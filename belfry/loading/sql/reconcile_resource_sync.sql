select
    type, id, if(synced.raw_id is null, 'missing', 'stale') as problem,
    synced.raw_id as synced_raw_id, landed.raw_id, landed.updated_at, landed.extracted_at
from current_resources as landed
left join incremental_resource_sync as synced using (type, id)
where source_table = 'pco_people' and synced.raw_id is distinct from landed.raw_id
