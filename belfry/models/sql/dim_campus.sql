select c.pco_campus_id, l.id as es_location_id, c.* exclude (pco_campus_id)
from current_campuses as c
left join current_locations as l
    on lower(c.campus_name) = lower(l.name)
    or (lower(c.campus_name) = 'salt lake' and lower(l.name) = 'salt lake city')
