-- Each run takes two turns, people and then users, and every turn carries all earlier rows along.
with recursive turns as (
    select *, source || ':' || record_id as record, 2 * run - (source = 'pco')::int as turn
    from registry_partners
),
registry as (
    select 0 as turn, '' as record, '' as person_key, '' as match_method, 0 as first_run
    union all
    (
        select turn + 1, record, person_key, match_method, first_run from registry where turn < 6
        union all
        select
            t.turn, t.record, coalesce(min(r.person_key), t.record),
            arg_min(t.match_method, r.person_key), t.run
        from turns as t
        join registry as previous on previous.record = '' and t.turn = previous.turn + 1
        left join registry as r on r.record = t.partner
        where t.record not in (select record from registry)
        group by t.turn, t.record, t.run
    )
),
final as (select * from registry where turn = 6)
select
    source, record_id, own.person_key, own.match_method,
    own.person_key = own.record as is_primary_source, own.first_run::bigint as first_run,
    min(other.person_key) filter (other.person_key <> own.person_key) as merge_candidate_key
from turns as t
join final as own on own.record = t.record
left join final as other on other.record = t.partner
where t.run = 3
group by all
