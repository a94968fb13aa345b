-- Every step from every roster entry along `superseded_by`, until an id repeats.
with recursive entries as (select * from roster_rows where is_kept),
walks(origin, place, trail) as (
    select person_local_id, person_local_id, []::varchar[] from entries
    union all
    select w.origin, e.superseded_by, list_append(w.trail, w.place)
    from walks as w
    join entries as e on e.person_local_id = w.place
    where e.superseded_by is not null and not list_contains(w.trail, w.place)
)
select
    w.*,
    e.person_local_id is null as is_missing,
    e.person_local_id is not null and e.superseded_by is null as is_end
from walks as w
left join entries as e on e.person_local_id = w.place
