-- Each gathering with every member whose window covers it.
select distinct f.village_id, f.gathering_date, w.person_local_id
from (select distinct village_id, gathering_date from valid_forms) as f
join membership_windows as w using (village_id)
where f.gathering_date between w.membership_start_date and ifnull(w.membership_end_date, 'infinity')
