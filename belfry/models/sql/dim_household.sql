select
    id as pco_household_id,
    @attr(name) as household_name,
    @bigint(member_count) as member_count,
    @attr(primary_contact_id) as primary_contact_id,
    @attr(primary_contact_name) as primary_contact_name,
    @timestamp(created_at) as created_at,
    updated_at
from current_resources
where source_table = 'pco_people' and type = 'Household'
