with earlier as (
    select distinct on (pco_headcount_id) * exclude (extracted_at, age)
    from headcount_deliveries
    where extracted_at < timestamptz '2026-03-01 00:00:00Z'
    order by age
)
select
    f.*,
    case
        when e.pco_headcount_id is null then 'inserted'
        when to_json(e) = to_json(f) then 'unchanged'
        else 'updated'
    end as merge_action
from fact_headcounts as f
left join earlier as e on e.pco_headcount_id = f.pco_headcount_id
