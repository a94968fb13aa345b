-- Each warehouse table with its number of rows and of key values that occur more than once.
with profiles(table_name, copies) as (
    select 'dim_household', array(
        select count(*) from dim_household
        group by pco_household_id
    )
    union all
    select 'dim_plan', array(
        select count(*) from dim_plan
        group by pco_plan_id
    )
    union all
    select 'service_lookup_dimensions', array(
        select count(*) from service_lookup_dimensions
        group by type, id
    )
    union all
    select 'dim_group', array(
        select count(*) from dim_group
        group by es_group_id
    )
    union all
    select 'dim_team', array(
        select count(*) from dim_team
        group by es_team_id
    )
    union all
    select 'dim_course', array(
        select count(*) from dim_course
        group by es_course_id
    )
    union all
    select 'fact_check_ins', array(
        select count(*) from fact_check_ins
        group by pco_check_in_id
    )
    union all
    select 'fact_headcounts', array(
        select count(*) from fact_headcounts
        group by pco_headcount_id
    )
    union all
    select 'fact_es_events', array(
        select count(*) from fact_es_events
        group by es_event_id
    )
    union all
    select 'dim_campus', array(
        select count(*) from dim_campus
        group by pco_campus_id, es_location_id
    )
    union all
    select 'person_custom_fields', array(
        select count(*) from person_custom_fields
        group by pco_person_id
    )
    union all
    select 'bridge_person_identity', array(
        select count(*) from bridge_person_identity
        group by pco_person_id, es_user_id
    )
    union all
    select 'dim_person', array(
        select count(*) from dim_person
        group by pco_person_id, es_user_id
    )
    union all
    select 'dim_village', array(
        select count(*) from dim_village
        group by village_id
    )
    union all
    select 'resolve_roster_chains', array(
        select count(*) from resolve_roster_chains
        group by person_local_id
    )
    union all
    select 'dim_village_member', array(
        select count(*) from dim_village_member
        group by person_local_id
    )
    union all
    select 'resolve_attendance', array(
        select count(*) from resolve_attendance
        group by village_id, gathering_date, person_local_id
    )
    union all
    select 'membership_windows', array(
        select count(*) from membership_windows
        group by person_local_id
    )
    union all
    select 'fact_village_submission', array(
        select count(*) from fact_village_submission
        group by submission_id
    )
    union all
    select 'fact_village_gathering', array(
        select count(*) from fact_village_gathering
        group by village_id, gathering_date
    )
    union all
    select 'fact_village_attendance', array(
        select count(*) from fact_village_attendance
        group by village_id, gathering_date, person_local_id
    )
    union all
    select 'mart_attendance_trends', array(
        select count(*) from mart_attendance_trends
        group by week_start
    )
    union all
    select 'mart_campus_summary', array(
        select count(*) from mart_campus_summary
        group by pco_campus_id, es_location_id
    )
    union all
    select 'mart_group_summary', array(
        select count(*) from mart_group_summary
        group by es_group_id
    )
    union all
    select 'mart_person_engagement', array(
        select count(*) from mart_person_engagement
        group by primary_source, person_id
    )
    union all
    select 'mart_village_attendance', array(
        select count(*) from mart_village_attendance
        group by village_id, gathering_date
    )
    union all
    select 'mart_member_engagement', array(
        select count(*) from mart_member_engagement
        group by person_local_id
    )
)
select
    table_name,
    ifnull(list_sum(copies), 0)::bigint as row_count,
    len([n for n in copies if n > 1]) as repeated_keys
from profiles
