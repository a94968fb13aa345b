select a.village_id, gathering_date, person_local_id, membership_start_date, membership_end_date
from resolve_attendance as a
left join membership_windows using (person_local_id)
where (
    gathering_date between membership_start_date and ifnull(membership_end_date, 'infinity')
) is not true
