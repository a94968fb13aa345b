select
    person_local_id, church_name, village_name, display_name, consecutive_misses,
    days_since_last_attended,
    floor(gatherings_attended * 100 / gatherings_eligible + 0.5) / 100 as rate
from mart_member_engagement
where consecutive_misses >= 3 and not is_retired
