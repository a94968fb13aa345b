with members as (
    select
        m.person_local_id, m.village_id, m.retired_date, min(e.first_seen_date) as first_seen_date
    from resolve_roster_chains as m
    join resolve_roster_chains as e on e.current_person_local_id = m.person_local_id
    group by all
)
select
    person_local_id,
    m.village_id,
    first_seen_date,
    min(gathering_date) as first_attended_date,
    max(gathering_date) as last_attended_date,
    count(gathering_date) as gatherings_attended,
    list_min([first_seen_date, first_attended_date]) as membership_start_date,
    if(retired_date is null, null, list_max([retired_date, last_attended_date]))
        as membership_end_date,
    retired_date is not null as is_retired
from members as m
left join resolve_attendance using (person_local_id)
group by person_local_id, m.village_id, first_seen_date, retired_date
