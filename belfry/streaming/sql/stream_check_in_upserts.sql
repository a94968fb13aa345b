select
    pco_check_in_id, raw_id, pco_person_id, pco_event_id, kind, is_one_time_guest, checked_out_at,
    created_at, f.updated_at
from fact_check_ins as f
join current_resources
    on source_table = 'pco_activity' and type = 'CheckIn' and id = pco_check_in_id
