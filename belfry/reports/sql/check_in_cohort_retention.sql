with visits as (
    select
        pco_person_id as person,
        kind,
        date_trunc('month', @utc_date(created_at))::date as visited,
        min(visited) over (partition by pco_person_id) as cohort_month
    from fact_check_ins
    where pco_person_id is not null and created_at is not null
),
cohorts as (select cohort_month, count(distinct person) as cohort_size from visits group by all)
select
    cohort_month,
    date_diff('month', cohort_month, visited) as months_since,
    cohort_size,
    count(distinct person) as active_people,
    count(distinct person) filter (kind = 'Volunteer') as serving_people,
    active_people / cohort_size as retention
from visits
join cohorts using (cohort_month)
group by cohort_month, visited, cohort_size
