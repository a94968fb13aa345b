select cell, parsed_at, count(*) as cell_count
from (
    select submitted_at as cell from sheet_submissions
    union all select processed_at from sheet_submissions
    union all select loaded_at from sheet_attendance_log
    union all select logged_at from sheet_errors
)
left join time_cells using (cell)
where cell is not null
group by all
