select
    ['village', 'church', null, 'network'][1 + grouping(church_code, village_id)] as level,
    church_code,
    village_id,
    count(distinct village_gathering_sk) as gatherings,
    count(distinct person_local_id) as people,
    count(*) as eligible,
    count(*) filter (attended_flag) as present,
    avg(attended_flag::int) as attendance_rate
from fact_village_attendance
group by rollup (church_code, village_id)
