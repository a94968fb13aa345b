select
    person_local_id, village_id, coalesce(place, person_local_id) as current_person_local_id,
    coalesce(len(trail), 0) as supersede_hops,
    current_person_local_id = person_local_id as is_current,
    display_name, choice_label, name_completeness, first_seen_date, retired_date, superseded_by
from roster_rows
left join correction_walks on origin = person_local_id and is_end
where is_kept
