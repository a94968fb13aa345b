select
    id::varchar as es_team_id, name as team_name, typename as team_type_name,
    teamtype as team_type, teamtags as team_tags, description, leader, weekday, sites,
    parentteam as parent_team, visibility, disabled, created, lastupdated as last_updated
from current_catalog
where feed = 'teams'
