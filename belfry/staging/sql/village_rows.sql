-- The cleaned village registry, marking the row that counts for each id.
select
    @text(s.village_id) as village_id,
    @text(s.church_code) as church_code,
    @text(s.village_name) as village_name,
    @text(s.tab_name) as tab_name,
    @text(s.leader_names) as leader_names,
    @text(s.page_item_id) as page_item_id,
    @text(s.checkbox_item_id) as checkbox_item_id,
    @text(s.correction_item_id) as correction_item_id,
    @text(s.newnames_item_id) as newnames_item_id,
    lower(@text(s.status)) as status,
    @sheet_date(s.created_at) as created_date,
    @text(s.academic_year) as academic_year,
    row_number() over (
        partition by @text(s.village_id)
        order by
            s.village_id desc, s.church_code desc, s.village_name desc, s.tab_name desc,
            s.leader_names desc, s.page_item_id desc, s.checkbox_item_id desc,
            s.correction_item_id desc, s.newnames_item_id desc, s.status desc, s.created_at desc,
            s.academic_year desc
    ) = 1 as is_kept
from sheet_villages as s
where @text(s.village_id) is not null
