select
    m.person_local_id, m.village_id, v.leader_names, m.display_name, m.engagement_status,
    m.consecutive_misses,
    (select max(gathering_date) from fact_village_gathering where village_id = m.village_id)
        as last_gathering_date,
    m.pco_match_confidence, p.pco_person_id, p.total_check_ins, p.volunteer_check_ins,
    p.last_check_in_at, p.is_baptized
from mart_member_engagement as m
left join dim_village as v on v.village_id = m.village_id
left join mart_person_engagement as p
    on p.pco_person_id = if(m.pco_match_confidence in ('exact', 'likely'), m.pco_person_id, null)
where not m.is_retired
