-- Every distinct cell that is read as a local clock time, with its instant.
with cells as (
    select submitted_at as cell from sheet_submissions
    union select processed_at from sheet_submissions
    union select loaded_at from sheet_attendance_log
    union select logged_at from sheet_errors
    union select last_response_at from sheet_churches
    union select created_at from sheet_churches
),
numbers as (
    select
        cell,
        @trim(cell) as t,
        try_cast(regexp_extract_all(t, '\d+') as bigint[]) || [0, 0, 0] as n
    from cells
),
walls as (
    select cell, try(case
        when regexp_full_match(t, '\d+(\.\d+)?')
            then timestamp '1899-12-30' + to_seconds(round(t::decimal(30, 20) * 86400)::bigint)
        when n[4] > 23 or n[5] > 59 or n[6] > 59 then null
        when regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]\d\d?:\d\d:\d\d)?')
            then make_timestamp(n[1], n[2], n[3], n[4], n[5], n[6])
        when regexp_full_match(t, '\d\d?/\d\d?/\d{4}([\t-\r\x{85}\p{Z}]+\d\d?:\d\d:\d\d)?')
            then make_timestamp(n[3], n[1], n[2], n[4], n[5], n[6])
        when regexp_full_match(t, '\d\d?/\d\d?/\d\d')
            then make_timestamp(n[3] + if(n[3] < 69, 2000, 1900), n[1], n[2], 0, 0, 0)
    end) as wall
    from numbers
),
readings as (
    select *, timezone('America/Los_Angeles', wall) as later, later - to_hours(1) as earlier
    from walls
    where year(wall) between 1 and 9999
)
select cell, if(timezone('America/Los_Angeles', earlier) = wall, earlier, later) as parsed_at
from readings
