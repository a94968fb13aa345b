select
    id::varchar as es_course_id, name as course_name, body, coursetype as course_type, tags, sites,
    moderators, numberofmodules as number_of_modules,
    numberoftotalmodules as number_of_total_modules,
    numberofoptionalmodules as number_of_optional_modules,
    numberofenrollments as number_of_enrollments, coursevisibility as course_visibility, disabled,
    startdate as start_date, lastupdated as last_updated
from current_catalog
where feed = 'courses'
