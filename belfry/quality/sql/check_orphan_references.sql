with children(subject, missing_key, parent) as (
    select 'fact_check_ins.pco_person_id', pco_person_id, 'people' from fact_check_ins
    union all select 'stage_contacts.pco_person_id', pco_person_id, 'people' from stage_contacts
    union all
    select 'dim_household.primary_contact_id', primary_contact_id, 'people' from dim_household
    union all select 'fact_check_ins.pco_event_id', pco_event_id, 'Event' from fact_check_ins
    union all select 'stage_people.pco_campus_id', pco_campus_id, 'Campus' from stage_people
    union all
    select 'dim_plan.pco_service_type_id', pco_service_type_id, 'ServiceType' from dim_plan
    union all select 'stage_roster.village_id', village_id, 'villages' from stage_roster
    union all select 'stage_submissions.village_id', village_id, 'villages' from stage_submissions
    union all select 'stage_roster.superseded_by', superseded_by, 'roster' from stage_roster
    union all
    select 'stage_attendance_log.person_local_id', person_local_id, 'roster'
    from stage_attendance_log
    union all
    select 'stage_attendance_log.submission_id', submission_id, 'forms' from stage_attendance_log
),
parents(parent, missing_key) as (
    select 'people', pco_person_id from stage_people
    union all select type, id from pco_lookups
    union all select 'villages', village_id from stage_villages
    union all select 'roster', person_local_id from stage_roster
    union all select 'forms', submission_id from stage_submissions
)
select subject, missing_key, count(*) as row_count
from children
anti join parents using (parent, missing_key)
where missing_key is not null
group by all
