with roll as (
    select village_id, gathering_date, person_local_id from expected_members
    union
    select village_id, gathering_date, person_local_id from resolve_attendance
)
select
    g.village_gathering_sk,
    md5(g.village_gathering_sk || '|' || r.person_local_id) as village_attendance_sk,
    g.village_id, g.church_code, g.church_sk, g.church_name, g.village_name, g.leader_names,
    g.pco_campus_id, g.campus_name, g.academic_year, g.gathering_date, g.gathering_week_start_date,
    g.gathering_type, r.person_local_id, m.display_name, m.choice_label, m.name_completeness,
    m.has_full_name, m.is_retired as member_is_retired,
    a.first_submission_id is not null as attended_flag,
    ifnull(a.source_submission_count, 0) as source_submission_count, a.person_name_at_submission,
    m.pco_person_id, ifnull(m.pco_match_confidence, 'unmatched') as pco_match_confidence
from roll as r
left join resolve_attendance as a using (village_id, gathering_date, person_local_id)
join fact_village_gathering as g using (village_id, gathering_date)
left join dim_village_member as m on m.person_local_id = r.person_local_id
