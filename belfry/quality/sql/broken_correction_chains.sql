select
    person_local_id,
    village_id,
    case when is_missing then 'dangling' when place = origin then 'in_cycle' else 'into_cycle' end
        as reason,
    if(is_missing, place, list_min(trail[list_position(trail, place):])) as culprit_id
from correction_walks
join roster_rows on person_local_id = origin and is_kept
where is_missing or list_contains(trail, place)
