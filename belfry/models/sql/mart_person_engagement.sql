with activity as (
    select
        pco_person_id,
        count(*) as total,
        count(distinct @utc_date(created_at)) as dates,
        count(*) filter (kind = 'Regular') as regular,
        count(*) filter (kind = 'Volunteer') as volunteer,
        min(created_at) as first_check_in_at,
        max(created_at) as last_check_in_at
    from fact_check_ins
    group by pco_person_id
)
select
    coalesce(pco_person_id, es_user_id) as person_id, pco_person_id, es_user_id, primary_source,
    es_match_method, es_match_confidence, first_name, last_name, full_name, status, membership,
    is_child, pco_email, pco_phone, pco_city, pco_state, is_baptized, baptism_date, baptism_site,
    school_year, demographic, major, ownership_start_date, ownership_end_date, village_leaders,
    huddle_leader, serving, discipleship_type, staff_role, belief_status, relational_status,
    discipleship_context, discipleship_generation, es_group_leader, es_current_groups,
    es_current_teams, es_email, coalesce(total, 0) as total_check_ins,
    coalesce(dates, 0) as check_in_days, coalesce(regular, 0) as regular_check_ins,
    coalesce(volunteer, 0) as volunteer_check_ins, first_check_in_at, last_check_in_at,
    last_village_activity, last_discipleship_activity,
    date '2026-04-01' - @utc_date(last_check_in_at) as days_since_last_check_in,
    created_at as pco_created_at
from dim_person
left join activity using (pco_person_id)
