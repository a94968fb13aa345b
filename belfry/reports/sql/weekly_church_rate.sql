select
    church_name,
    gathering_week_start_date,
    count(*) filter (attended_flag) as present,
    count(*) as eligible,
    present / eligible as rate
from fact_village_attendance
group by church_name, gathering_week_start_date
