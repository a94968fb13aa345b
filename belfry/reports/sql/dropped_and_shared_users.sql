with candidates as (
    select
        es_user_id,
        count(*) as candidate_people,
        (select count(*) from dim_person as p where p.es_user_id = b.es_user_id) as chosen_by,
        arg_min(match_confidence, list_position(['exact', 'likely', 'ambiguous'], match_confidence))
            as best_confidence
    from bridge_person_identity as b
    group by es_user_id
)
select es_user_id, if(chosen_by = 0, 'dropped', 'shared') as issue, * exclude (es_user_id)
from candidates
where chosen_by <> 1
