select village_id, gathering_date, attendee_count, eligible_member_count, attendance_rate
from fact_village_gathering
where absent_count < 0
