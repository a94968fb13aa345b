select village_id, village_name, church_name, leader_names, days_since_village_last_gathering
from mart_village_attendance
where is_latest_gathering and days_since_village_last_gathering >= 21
