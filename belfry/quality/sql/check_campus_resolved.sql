select village_id, church_code, church_name, church_status
from dim_village
where pco_campus_id is null and church_status in ('active', 'not_built')
