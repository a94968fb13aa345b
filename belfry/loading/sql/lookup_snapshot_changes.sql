with kept as (
    select distinct on (type, id, generation) *
    from pco_lookups
    order by extracted_at desc, raw_id desc
), successions as (
    select later.type, later.generation, max(earlier.generation) as snapshot_before
    from (select distinct type, generation from kept) as later
    join (select distinct type, generation from kept) as earlier
        on earlier.type = later.type and earlier.generation < later.generation
    group by all
), compared as (
    select
        s.type, known.id, s.generation, present.raw_id, prior.raw_id is not null as was_there,
        present.attributes is distinct from prior.attributes
            or present.relationships is distinct from prior.relationships as differs,
        (
            select arg_max(past.raw_id, past.generation) from kept as past
            where past.type = s.type and past.id = known.id and past.generation < s.generation
        ) as previous_raw_id
    from successions as s
    join (select distinct type, id from kept) as known on known.type = s.type
    left join kept as present
        on present.type = s.type and present.id = known.id and present.generation = s.generation
    left join kept as prior
        on prior.type = s.type and prior.id = known.id and prior.generation = s.snapshot_before
)
select
    type, id, generation,
    case
        when raw_id is null then if(was_there, 'removed', null)
        when previous_raw_id is null then 'added'
        when not was_there then 'restored'
        when differs then 'changed'
    end as change,
    raw_id, previous_raw_id
from compared
where change is not null
