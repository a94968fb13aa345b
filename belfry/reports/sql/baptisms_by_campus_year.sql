with dated as (
    select pco_campus_id, is_baptized, year(@sheet_date(f.baptism_date)) as baptism_year
    from stage_people
    join person_custom_fields as f using (pco_person_id)
)
select
    pco_campus_id,
    baptism_year,
    count(*) as baptisms,
    (sum(count(*)) over (partition by baptism_year))::bigint as network_baptisms
from dated
where baptism_year is not null or @norm(is_baptized) = 'true'
group by pco_campus_id, baptism_year
