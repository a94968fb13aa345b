select
    id::varchar as es_group_id, name as group_name, grouptype as group_type,
    grouptags as group_tags, description, leader, leader_in_training, weekday,
    meetingtime as meeting_time, sites, parentgroup as parent_group,
    leadershipgroups as leadership_groups, visibility,
    disableregistrations as disable_registrations, created, lastupdated as last_updated
from current_catalog
where feed = 'groups'
