select distinct on (v.village_id)
    v.village_id, v.church_code, church_sk, church_name, village_name, leader_names, tab_name,
    academic_year, v.status as village_status, v.created_date as village_created_date,
    pco_campus_id, campus_name, city as campus_city, state as campus_state,
    c.status as church_status, school_year_start_date, church_email, church_pastor_email,
    church_manager_email, last_response_at as church_last_response_at, workbook_id, form_id,
    form_url, page_item_id, checkbox_item_id, correction_item_id, newnames_item_id
from village_rows as v
left join church_rows as c on c.church_code = v.church_code and c.is_kept
left join current_campuses on @norm(campus_name) = @norm(church_name)
where v.is_kept
order by pco_campus_id
