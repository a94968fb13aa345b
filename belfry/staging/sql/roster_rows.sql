-- The cleaned roster, marking the row that counts for each id.
select
    @text(s.person_local_id) as person_local_id,
    @text(s.village_id) as village_id,
    @text(s.display_name) as display_name,
    @text(s.choice_label) as choice_label,
    lower(@text(s.completeness)) as name_completeness,
    @sheet_date(s.first_seen_at) as first_seen_date,
    @sheet_date(s.retired_at) as retired_date,
    @text(s.superseded_by) as superseded_by,
    row_number() over (
        partition by @text(s.person_local_id)
        order by
            s.village_id desc, s.person_local_id desc, s.display_name desc, s.choice_label desc,
            s.completeness desc, s.first_seen_at desc, s.retired_at desc, s.superseded_by desc
    ) = 1 as is_kept
from sheet_roster as s
where @text(s.person_local_id) is not null
