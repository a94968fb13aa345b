-- The nth miss of a run stands for one run that got n long.
with numbered as (
    select person_local_id, bool_or(attended_flag) as attended_flag, row_number() over member as n
    from fact_village_attendance
    group by person_local_id, gathering_date
    window member as (partition by person_local_id order by gathering_date)
),
placed as (
    select
        n - ifnull(max(n) filter (attended_flag) over (member order by n), 0) as misses,
        n < max(n) filter (attended_flag) over member as came_back
    from numbered
    window member as (partition by person_local_id)
)
select
    misses,
    count(*) as runs,
    count(*) filter (came_back) as "returns",
    "returns" / runs as return_rate
from placed
where misses > 0
group by misses
