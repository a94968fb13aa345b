with gaps as (
    select *, epoch(logged_at) - epoch(lag(logged_at) over in_time) > 900 as starts_burst
    from error_log_review
    where logged_at is not null
    window in_time as (partition by church_code, context order by logged_at)
),
numbered as (
    select *, count(*) filter (starts_burst) over in_time as burst
    from gaps
    window in_time as (partition by church_code, context order by logged_at)
)
select
    church_code,
    context,
    min(logged_at) as started_at,
    max(logged_at) as ended_at,
    count(*) filter (severity = 'warn') as warnings,
    count(*) filter (severity = 'error') as errors
from numbered
group by church_code, context, burst
