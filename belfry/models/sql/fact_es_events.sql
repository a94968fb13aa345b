select
    id::varchar as es_event_id, name as event_name, eventdate as event_date,
    starttime as start_time, tags, sites, address, eventleaders as event_leaders, attendance,
    attendencecounts as attendance_counts, rostersize as roster_size,
    rosterpercent as roster_percent, visibility, created, lastupdated as last_updated
from current_catalog
where feed = 'events'
