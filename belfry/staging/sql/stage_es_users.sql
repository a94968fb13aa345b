select
    id::varchar as es_user_id, firstname as first_name, lastname as last_name, username,
    usertype as user_type, phone, city, state_province, country, address_line_1, address_line_2,
    zip_postal_code, site, tags, demographic, belief_status, relational_status, marital_status,
    discipleship_context, discipleship_generation, currentgroups as current_groups,
    currentteams as current_teams, group_id, group_leader, last_village_activity,
    last_discipleship_activity, lastupdated as last_updated
from es_users
qualify row_number() over (
    partition by id order by lastupdated desc nulls last, extracted_at desc, raw_id desc
) = 1
