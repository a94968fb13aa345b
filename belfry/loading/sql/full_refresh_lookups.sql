select distinct on (type, id) type, id, @attr(name) as name, raw_id, generation
from resource_deliveries
where source_table = 'pco_lookups'
    and (type, generation) in (select type, max(generation) from pco_lookups group by type)
order by extracted_at desc, raw_id desc
