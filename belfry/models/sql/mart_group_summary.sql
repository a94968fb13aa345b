select
    es_group_id, group_name, group_type, group_tags, leader, leader_in_training, weekday,
    meeting_time,
    (select name from current_locations where id = @trim(first_site)) as primary_campus,
    (
        select count(*) from stage_es_users where current_groups like '%' || group_name || '%'
    ) as member_count,
    visibility, created, last_updated
from (select *, split_part(sites, ',', 1) as first_site from dim_group)
