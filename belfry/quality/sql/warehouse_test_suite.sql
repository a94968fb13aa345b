with results(test, subject, failures) as materialized (
    select 'not_null', 'membership_windows.membership_start_date', count(*)
    from membership_windows where membership_start_date is null
    union all
    select 'not_null', 'dim_village.church_code', count(*)
    from dim_village where church_code is null
    union all
    select 'not_null', 'dim_village_member.village_id', count(*)
    from dim_village_member where village_id is null
    union all
    select 'not_null', 'mart_member_engagement.village_id', count(*)
    from mart_member_engagement where village_id is null
    union all
    select 'relationships', 'dim_village_member.village_id', count(village_id)
    from dim_village_member anti join dim_village using (village_id)
    union all
    select 'relationships', 'fact_village_gathering.village_id', count(village_id)
    from fact_village_gathering anti join dim_village using (village_id)
    union all
    select 'relationships', 'fact_village_attendance.person_local_id', count(person_local_id)
    from fact_village_attendance anti join dim_village_member using (person_local_id)
    union all select 'assertion', 'check_campus_resolved', count(*) from check_campus_resolved
    union all
    select 'assertion', 'check_attendance_in_window', count(*) from check_attendance_in_window
    union all select 'assertion', 'check_log_grain', count(*) from check_log_grain
    union all select 'assertion', 'check_rate_bounds', count(*) from check_rate_bounds
    union all
    select 'assertion', 'check_attendance_grain', count(*)
    from (
        select 1 from fact_village_attendance
        group by village_gathering_sk, person_local_id
        having count(*) > 1
    )
)
select *, failures = 0 as passed from results
union all
select 'unique_key', table_name, repeated_keys, repeated_keys = 0 from table_profiles
