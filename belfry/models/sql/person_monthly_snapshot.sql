with visits as (
    select distinct pco_person_id, village_id, gathering_date
    from resolve_attendance
    join link_roster_to_people using (person_local_id)
    where pco_match_confidence in ('exact', 'likely')
),
dated as (select pco_person_id, kind, @utc_date(created_at) as checked_in from fact_check_ins),
months as (
    select
        pco_person_id,
        pco_campus_id,
        last_day(unnest(range(date '2025-09-01', date '2026-04-01', interval 1 month))) as month_end
    from stage_people
)
select
    pco_person_id,
    month_end,
    pco_campus_id,
    (
        select count(distinct checked_in) from dated as c
        where c.pco_person_id = m.pco_person_id and month_end - checked_in between 0 and 29
    ) as check_in_days_30d,
    (
        select count(*) from dated as c
        where c.pco_person_id = m.pco_person_id and month_end - checked_in between 0 and 89
            and kind = 'Volunteer'
    ) as serving_90d,
    (
        select count(*) from visits as v
        where v.pco_person_id = m.pco_person_id and month_end - gathering_date between 0 and 29
    ) as village_attendance_30d
from months as m
