select
    id as pco_person_id,
    @attr(first_name) as first_name,
    @attr(last_name) as last_name,
    @attr(name) as full_name,
    @attr(nickname) as nickname,
    @attr(given_name) as given_name,
    @attr(middle_name) as middle_name,
    @attr(gender) as gender,
    @attr(membership) as membership,
    @attr(status) as status,
    @date(birthdate) as birthdate,
    @date(anniversary) as anniversary,
    @bigint(grade) as grade,
    @bigint(graduation_year) as graduation_year,
    @attr(school_type) as school_type,
    @boolean(child) as is_child,
    @attr(avatar) as avatar_url,
    @attr(directory_status) as directory_status,
    @boolean(passed_background_check) as passed_background_check,
    @link(primary_campus) as pco_campus_id,
    @timestamp(inactivated_at) as inactivated_at,
    @timestamp(created_at) as created_at,
    updated_at
from current_resources
where source_table = 'pco_people' and type = 'Person'
