select
    person_local_id, e.village_id, church_code, church_name, village_name, academic_year,
    pco_campus_id, display_name, choice_label, name_completeness,
    name_completeness = 'full' as has_full_name, current_person_local_id, is_current,
    supersede_hops, superseded_by, retired_date, e.first_seen_date, membership_start_date,
    membership_end_date, first_attended_date, last_attended_date,
    coalesce(gatherings_attended, 0) as gatherings_attended,
    retired_date is not null as is_retired, pco_person_id, pco_match_confidence
from resolve_roster_chains as e
join link_roster_to_people using (person_local_id)
left join membership_windows using (person_local_id)
left join dim_village as v on v.village_id = e.village_id
