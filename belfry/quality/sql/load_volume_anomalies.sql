with loads as (
    select type, @utc_date(extracted_at) as load_date, raw_id
    from (select * from pco_people union all select * from pco_activity)
),
calendar as (
    select
        type,
        unnest(generate_series(min(load_date), max(load_date), interval 1 day))::date as load_date
    from loads
    group by type
),
counted as (
    select type, load_date, count(raw_id) as row_count
    from calendar
    left join loads using (type, load_date)
    group by all
)
select
    *,
    if(count(*) over earlier = 7, quantile_disc(row_count, 0.5) over earlier, null) as baseline,
    case when row_count > 2 * baseline then 'spike' when row_count < baseline / 2 then 'drop' end
        as anomaly
from counted
window earlier as (partition by type order by load_date rows between 7 preceding and 1 preceding)
