with entries as (
    select
        *,
        regexp_extract(display_name, '^[^\t-\r\x{85}\p{Z}]+') as word,
        display_name[length(word) + 1:] as rest,
        if(name_completeness = 'full' and rest <> '', lower(word), null) as first_name_norm,
        if(name_completeness = 'full' and rest <> '', @norm(rest), null) as last_name_norm
    from resolve_roster_chains
),
candidates as (
    select e.person_local_id, p.pco_person_id as id, p.pco_campus_id = v.pco_campus_id as is_local
    from entries as e
    join dim_village as v using (village_id)
    join named_people as p on p.first_key = e.first_name_norm and p.last_key = e.last_name_norm
    where e.is_current
)
select
    person_local_id,
    first_name_norm,
    last_name_norm,
    coalesce(min(id) filter (is_local), min(id)) as pco_person_id,
    case
        when count(id) = 0 then 'unmatched'
        when count(id) filter (is_local) = 1 then 'exact'
        when count(id) filter (is_local) = 0 and count(id) = 1 then 'likely'
        else 'ambiguous'
    end as pco_match_confidence
from entries
left join candidates using (person_local_id)
group by person_local_id, first_name_norm, last_name_norm
