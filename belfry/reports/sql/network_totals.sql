select *
from (
    select
        count(*) as total_headcount_records,
        sum(total)::bigint as total_headcount_sum,
        avg(total) as avg_headcount_per_record,
        min(created_at) as first_headcount_at,
        max(created_at) as last_headcount_at
    from fact_headcounts
)
positional join (
    select
        count(*) as total_check_ins,
        count(distinct pco_person_id) as unique_people_checked_in,
        count(*) filter (is_one_time_guest) as one_time_guests,
        min(created_at) as first_check_in_at,
        max(created_at) as last_check_in_at
    from fact_check_ins
)
