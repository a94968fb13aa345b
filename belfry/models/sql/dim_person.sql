with best as (
    select distinct on (pco_person_id) *
    from bridge_person_identity
    order by
        match_method = 'email' desc, match_confidence = 'exact' desc,
        match_confidence = 'likely' desc, campus_match desc, es_user_id desc
),
profiles as (
    select
        es_user_id, username as es_email, belief_status, relational_status, discipleship_context,
        discipleship_generation, current_groups as es_current_groups,
        current_teams as es_current_teams, group_leader as es_group_leader, last_village_activity,
        last_discipleship_activity
    from stage_es_users
)
select
    p.pco_person_id, b.es_user_id, b.match_method as es_match_method,
    b.match_confidence as es_match_confidence, b.campus_match as es_campus_match,
    p.* exclude (pco_person_id, inactivated_at, created_at, updated_at),
    c.* exclude (pco_person_id), f.* exclude (pco_person_id), u.* exclude (es_user_id),
    'pco' as primary_source, p.inactivated_at, p.created_at, p.updated_at
from stage_people as p
left join best as b on b.pco_person_id = p.pco_person_id
left join profiles as u on u.es_user_id = b.es_user_id
left join primary_contacts as c on c.pco_person_id = p.pco_person_id
left join person_custom_fields as f on f.pco_person_id = p.pco_person_id
union all by name
select
    u.*, s.first_name, s.last_name, s.first_name || ' ' || s.last_name as full_name,
    'es_only' as primary_source
from profiles as u
join stage_es_users as s on s.es_user_id = u.es_user_id
anti join bridge_person_identity as b on b.es_user_id = u.es_user_id
