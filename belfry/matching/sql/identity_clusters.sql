with recursive records as (
    select 'pco' as source, pco_person_id as record_id from stage_people
    union all select 'es', es_user_id from stage_es_users
),
links as (
    select 'pco:' || pco_person_id as one, 'es:' || es_user_id as other
    from (select * from bridge_person_identity union all by name select * from match_by_phone)
    where match_confidence <> 'ambiguous'
),
reachable(source, record_id, node) as (
    select source, record_id, source || ':' || record_id from records
    union
    select source, record_id, other
    from reachable
    join (select one, other from links union select other, one from links) on one = node
)
select
    *,
    count(*) filter (source = 'pco') over (partition by cluster_id) as people,
    count(*) filter (source = 'es') over (partition by cluster_id) as users,
    greatest(people, users) > 1 as is_merge_candidate
from (select source, record_id, min(node) as cluster_id from reachable group by all)
