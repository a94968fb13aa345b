with recursive nodes as (
    select
        es_group_id as id,
        parent_group::varchar as parent,
        (select count(*) from stage_es_users where group_id::varchar = es_group_id) as direct_users
    from dim_group
),
paths(id, path, direct_users) as (
    select id, [id], direct_users from nodes
    where parent is null or parent not in (select id from nodes)
    union all
    select n.id, list_append(p.path, n.id), n.direct_users
    from paths as p
    join nodes as n on n.parent = p.id
),
subtrees as (
    select id, count(*) as subtree_groups, sum(direct_users)::bigint as subtree_users
    from (select unnest(path) as id, direct_users from paths)
    group by id
)
select
    id as es_group_id, path[1] as root_group_id, len(path) - 1 as depth, n.direct_users,
    subtree_groups, subtree_users
from nodes as n
left join paths using (id)
left join subtrees using (id)
