-- The cleaned church registry, marking the row that counts for each code.
select
    @text(s.church_code) as church_code,
    @text(s.church_name) as church_name,
    @count(s.church_sk) as church_sk,
    @text(s.workbook_id) as workbook_id,
    @text(s.form_id) as form_id,
    @text(s.form_url) as form_url,
    @text(s.church_email) as church_email,
    @text(s.church_pastor_email) as church_pastor_email,
    @text(s.church_manager_email) as church_manager_email,
    @sheet_date(s.school_year_start_date) as school_year_start_date,
    @text(s.template_version) as template_version,
    @sheet_time(s.last_response_at) as last_response_at,
    lower(@text(s.status)) as status,
    @sheet_time(s.created_at) as created_at,
    row_number() over (
        partition by @text(s.church_code)
        order by
            s.church_code desc, s.church_name desc, s.church_sk desc, s.workbook_id desc,
            s.form_id desc, s.form_url desc, s.church_email desc, s.church_pastor_email desc,
            s.church_manager_email desc, s.school_year_start_date desc, s.template_version desc,
            s.last_response_at desc, s.status desc, s.created_at desc
    ) = 1 as is_kept
from sheet_churches as s
where @text(s.church_code) is not null
