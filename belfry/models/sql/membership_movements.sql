-- The people at a month's end are counted afresh, not rolled forward.
with versions as (
    select
        id, updated_at, date_trunc('month', @utc_date(updated_at))::date as month_start,
        @link(primary_campus) as campus, @attr(membership) as status
    from resource_deliveries
    where source_table = 'pco_people' and type = 'Person' and updated_at is not null
    qualify row_number() over (
        partition by id, updated_at order by extracted_at desc, raw_id desc
    ) = 1
),
steps as (
    select
        *,
        lag(id) over life is null as is_first,
        lag(campus) over life as old_campus,
        lag(status) over life as old_status,
        lead(month_start) over life as next_month,
        case
            when is_first then 'first'
            when campus is distinct from old_campus then 'transfer'
            when status is distinct from old_status then 'status'
        end as cause
    from versions
    window life as (partition by id order by updated_at)
),
moves as (
    select month_start, campus, status, cause, true as enters from steps where cause is not null
    union all
    select month_start, old_campus, old_status, cause, false from steps where cause <> 'first'
)
select
    month_start, campus as pco_campus_id, status as membership,
    count(*) filter (cause = 'first') as first_seen,
    count(*) filter (cause = 'status' and enters) as status_in,
    count(*) filter (cause = 'status' and not enters) as status_out,
    count(*) filter (cause = 'transfer' and enters) as transfers_in,
    count(*) filter (cause = 'transfer' and not enters) as transfers_out,
    (
        select count(*) from steps as s
        where s.campus is not distinct from m.campus and s.status is not distinct from m.status
            and s.month_start <= m.month_start and ifnull(s.next_month > m.month_start, true)
    ) as people_at_month_end
from moves as m
group by month_start, campus, status
