select cell, shape, parsed_date, count(*) as cell_count
from (
    select gathering_date as cell from sheet_submissions
    union all select first_seen_at from sheet_roster
    union all select retired_at from sheet_roster
)
join date_cells using (cell)
group by all
