with early_forms as (
    select * from valid_forms where submitted_at < timestamptz '2026-03-01 00:00:00Z'
),
early_presence as (
    select distinct village_id, gathering_date, person_local_id
    from listings
    semi join early_forms using (submission_id)
),
early_windows as (
    select
        w.village_id,
        list_min([w.first_seen_date, min(gathering_date)]) as opens,
        list_max([ifnull(r.retired_date, 'infinity'), max(gathering_date)]) as closes
    from membership_windows as w
    join resolve_roster_chains as r using (person_local_id)
    left join early_presence using (person_local_id)
    group by person_local_id, w.village_id, w.first_seen_date, r.retired_date
),
early as (
    select village_id, gathering_date, [
        (
            select count(*) from early_presence as p
            where p.village_id = f.village_id and p.gathering_date = f.gathering_date
        ),
        (
            select count(*) from early_windows as w
            where w.village_id = f.village_id and f.gathering_date between opens and closes
        ),
        count(*)
    ] as counts
    from early_forms as f
    group by village_id, gathering_date
)
select
    village_id, gathering_date, attendee_count, eligible_member_count, submission_count,
    case
        when counts is null then 'new'
        when counts = [attendee_count, eligible_member_count, submission_count] then 'unchanged'
        else 'restated'
    end as refresh_action
from fact_village_gathering
left join early using (village_id, gathering_date)
