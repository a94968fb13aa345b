-- Every distinct cell that is read as a date, with its shape and its date.
with cells as (
    select gathering_date as cell from sheet_submissions
    union select first_seen_at from sheet_roster
    union select retired_at from sheet_roster
    union select created_at from sheet_villages
    union select school_year_start_date from sheet_churches
    union select json_extract_string(if(json_valid(attributes), attributes, null), '/value')
    from pco_people where type = 'FieldDatum'
),
shaped as (
    select
        cell,
        @trim(cell) as t,
        case
            when regexp_matches(t, '^\d{4}-\d{2}-\d{2}') then 'iso'
            when regexp_matches(t, '^\d{1,2}/\d{1,2}/\d{4}') then 'us'
            when regexp_matches(t, '^\d{1,2}/\d{1,2}/\d{2}([\t-\r\x{85}\p{Z}]|\z)') then 'us_short'
            when regexp_full_match(t, '\d+(\.\d+)?') then 'serial'
            else 'other'
        end as shape,
        regexp_extract_all(t, '\d+') as n
    from cells
),
dated as (
    select cell, shape, try(case shape
        when 'iso' then make_date(n[1]::int, n[2]::int, n[3][:2]::int)
        when 'us' then make_date(n[3][:4]::int, n[1]::int, n[2]::int)
        when 'us_short'
            then make_date(n[3]::int + if(n[3]::int < 69, 2000, 1900), n[1]::int, n[2]::int)
        when 'serial' then date '1899-12-30' + n[1]::int
    end) as d
    from shaped
)
select cell, shape, if(year(d) between 1 and 9999, d, null) as parsed_date from dated
