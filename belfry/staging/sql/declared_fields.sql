-- The record types of each resource table, with their attributes and links.
select source_table, type, list_concat(
    ['attributes.' || name for name in regexp_extract_all(attributes, '\w+')],
    ['relationships.' || name || '.data.id' for name in regexp_extract_all(links, '\w+')],
    if(type like 'Field%', [], ['attributes.created_at', 'attributes.updated_at'])
) as paths
from (values
    ('pco_people', 'Person', 'first_name last_name name nickname given_name middle_name gender
        membership status school_type avatar directory_status birthdate anniversary grade
        graduation_year child passed_background_check inactivated_at', 'primary_campus'),
    ('pco_people', 'Email', 'address location primary blocked', 'person'),
    ('pco_people', 'PhoneNumber', 'number e164 national international location carrier country_code
        primary', 'person'),
    ('pco_people', 'Address', 'street_line_1 street_line_2 city state zip country_code country_name
        location primary', 'person'),
    ('pco_people', 'FieldDatum', 'value file_name', 'customizable field_definition'),
    ('pco_people', 'Household', 'name primary_contact_id primary_contact_name member_count', ''),
    ('pco_activity', 'CheckIn', 'first_name last_name kind security_code emergency_contact_name
        emergency_contact_phone_number number one_time_guest confirmed_at checked_out_at',
        'person event event_period'),
    ('pco_activity', 'Headcount', 'total', 'attendance_type event_time'),
    ('pco_activity', 'Plan', 'title series_title dates short_dates plan_url sort_date last_time_at
        items_count plan_people_count needed_positions_count plan_notes_count service_time_count
        rehearsal_time_count total_length multi_day public', 'service_type'),
    ('pco_lookups', 'Campus', 'name city state country street zip phone_number
        contact_email_address website time_zone latitude longitude church_center_enabled', ''),
    ('pco_lookups', 'FieldDefinition', 'name slug data_type tab_id deleted_at sequence', ''),
    ('pco_lookups', 'Event', 'name frequency integration_key enable_services_integration
        pre_select_enabled location_times_enabled archived_at', ''),
    ('pco_lookups', 'ServiceType', 'name frequency last_plan_from sequence archived_at deleted_at',
        ''),
    ('pco_lookups', 'Team', 'name schedule_to default_status sequence rehearsal_team
        default_prepare_notifications secure_team assigned_directly archived_at deleted_at',
        'service_type')
) as types(source_table, type, attributes, links)
