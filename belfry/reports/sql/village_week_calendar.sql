with weeks as (
    select village_id, date '2025-08-18' + 7 * unnest(range(33))::int as week_start from dim_village
),
counted as (
    select
        w.village_id,
        week_start,
        isoyear(week_start) as iso_year,
        week(week_start) as iso_week,
        count(gathering_date) as gatherings,
        ifnull(sum(attendee_count), 0)::bigint as attendees
    from weeks as w
    left join fact_village_gathering as g
        on g.village_id = w.village_id and g.gathering_week_start_date = w.week_start
    group by all
)
select *, (week_start - (
    select ifnull(max(e.week_start), date '2025-08-11') from counted as e
    where e.village_id = c.village_id and e.week_start <= c.week_start and e.gatherings > 0
)) // 7 as silent_weeks
from counted as c
