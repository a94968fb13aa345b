with counted as (
    select
        date_trunc('week', @utc_date(created_at))::date as week_start,
        sum(total)::bigint as total_attendance,
        avg(total) as avg_headcount,
        count(*) as headcount_records
    from fact_headcounts
    where total > 0 and created_at is not null
    group by all
),
checked_in as (
    select
        date_trunc('week', @utc_date(created_at))::date as week_start,
        count(*) as total_check_ins,
        count(distinct pco_person_id) as unique_check_in_people,
        count(*) filter (kind = 'Regular') as regular_check_ins,
        count(*) filter (kind = 'Volunteer') as volunteer_check_ins,
        count(*) filter (is_one_time_guest) as one_time_guests
    from fact_check_ins
    where created_at is not null
    group by all
)
select * from counted full join checked_in using (week_start)
