with items as (
    select es_user_id, unnest(parts) as item, generate_subscripts(parts, 1) as place
    from (select es_user_id, string_split(current_groups, ',') as parts from stage_es_users)
)
select es_user_id, es_group_id, min(place) as list_position
from items
join dim_group on @text(item) = @text(group_name)
group by all
