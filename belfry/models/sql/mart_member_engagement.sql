with roll as (
    select
        person_local_id, gathering_date as met, attended_flag as came,
        max(gathering_date) filter (attended_flag) over (partition by person_local_id) as last_came
    from fact_village_attendance
),
figures as (
    select
        person_local_id,
        count(met) as gatherings_eligible,
        count(*) filter (came) as gatherings_attended,
        count(*) filter (not came) as gatherings_missed,
        avg(came::int) as attendance_rate,
        avg(came::int) filter (met >= date '2026-03-04') as attendance_rate_last_28_days,
        min(met) as first_eligible_gathering_date,
        max(met) as last_eligible_gathering_date,
        max(last_came) as last_attended_date,
        date '2026-04-01' - max(last_came) as days_since_last_attended,
        count(met) filter (last_came is null or met > last_came) as consecutive_misses
    from (select person_local_id from dim_village_member where is_current)
    left join roll using (person_local_id)
    group by person_local_id
)
select
    m.person_local_id, village_id, village_name, church_code, church_name, academic_year,
    pco_campus_id, display_name, name_completeness, has_full_name, membership_start_date,
    membership_end_date, is_retired, f.* exclude (person_local_id),
    case
        when is_retired then 'retired'
        when gatherings_eligible = 0 then 'no_data'
        else ['engaged', 'engaged', 'watch', 'drifting'][1 + least(consecutive_misses, 3)]
    end as engagement_status,
    pco_person_id, pco_match_confidence
from dim_village_member as m
join figures as f on f.person_local_id = m.person_local_id
