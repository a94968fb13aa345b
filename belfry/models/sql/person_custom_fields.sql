with data as (
    select
        @link(customizable) as pco_person_id,
        @link(field_definition) as definition,
        @attr(value) as v
    from current_resources
    where source_table = 'pco_people' and type = 'FieldDatum'
),
slugs as (
    select id as definition, @attr(slug) as slug
    from current_resources
    where source_table = 'pco_lookups' and type = 'FieldDefinition'
)
select
    pco_person_id,
    max(v) filter (slug = 'baptized') as is_baptized,
    max(v) filter (slug = 'baptism_date') as baptism_date,
    max(v) filter (slug = 'baptism_details') as baptism_details,
    max(v) filter (slug = 'network_baptism_site') as baptism_site,
    max(v) filter (slug = 'school_year') as school_year,
    max(v) filter (slug = 'demographic') as demographic,
    max(v) filter (slug = 'major') as major,
    max(v) filter (slug = 'employment') as employment,
    max(v) filter (slug = 'vocation') as vocation,
    max(v) filter (slug = 'ownership_start_date') as ownership_start_date,
    max(v) filter (slug = 'ownership_end_date') as ownership_end_date,
    max(v) filter (slug = 'village_leaders') as village_leaders,
    max(v) filter (slug = 'huddle_leader') as huddle_leader,
    max(v) filter (slug = 'serving') as serving,
    max(v) filter (slug = 'skills_interests') as skills_interests,
    max(v) filter (slug = 'send_trips') as send_trips,
    max(v) filter (slug = 'affinity_group') as affinity_group,
    max(v) filter (slug = '1_apest_result') as apest_result_1,
    max(v) filter (slug = '2_apest_result') as apest_result_2,
    max(v) filter (slug = 'discipleship_type') as discipleship_type,
    max(v) filter (slug = 'staff_role') as staff_role,
    max(v) filter (slug = 'archived_campus') as archived_campus
from data
join slugs using (definition)
group by pco_person_id
