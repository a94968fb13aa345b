with churches as (
    select church_code, min(pco_campus_id) as pco_campus_id
    from church_rows
    left join current_campuses on @norm(campus_name) = @norm(church_name)
    where is_kept
    group by church_code
),
owners as (select village_id, church_code from dim_village semi join churches using (church_code))
select
    o.church_code, 'mart_village_attendance' as table_name, village_gathering_sk as record_id,
    attendee_count as attendances
from mart_village_attendance
left join owners as o using (village_id)
union all
select o.church_code, 'mart_member_engagement', person_local_id, gatherings_attended
from mart_member_engagement
left join owners as o using (village_id)
union all
select church_code, 'mart_person_engagement', primary_source || ':' || person_id, total_check_ins
from mart_person_engagement
left join stage_people using (pco_person_id)
left join churches using (pco_campus_id)
