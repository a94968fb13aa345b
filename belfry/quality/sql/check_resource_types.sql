with declared(source_table, types, data_type, names) as (
    values
        ('pco_people', 'Person Email PhoneNumber Address Household', 'timestamp',
            'created_at updated_at'),
        ('pco_people', 'Person', 'date', 'birthdate anniversary'),
        ('pco_people', 'Person', 'bigint', 'grade graduation_year'),
        ('pco_people', 'Person', 'boolean', 'child passed_background_check'),
        ('pco_people', 'Person', 'timestamp', 'inactivated_at'),
        ('pco_people', 'Email PhoneNumber Address', 'boolean', 'primary'),
        ('pco_people', 'Email', 'boolean', 'blocked'),
        ('pco_people', 'Household', 'bigint', 'member_count'),
        ('pco_activity', 'CheckIn Headcount Plan', 'timestamp', 'created_at updated_at'),
        ('pco_activity', 'CheckIn', 'bigint', 'number'),
        ('pco_activity', 'CheckIn', 'boolean', 'one_time_guest'),
        ('pco_activity', 'CheckIn', 'timestamp', 'confirmed_at checked_out_at'),
        ('pco_activity', 'Headcount', 'bigint', 'total'),
        ('pco_activity', 'Plan', 'timestamp', 'sort_date last_time_at'),
        ('pco_activity', 'Plan', 'bigint', 'items_count plan_people_count needed_positions_count'),
        ('pco_activity', 'Plan', 'bigint', 'plan_notes_count service_time_count'),
        ('pco_activity', 'Plan', 'bigint', 'rehearsal_time_count total_length'),
        ('pco_activity', 'Plan', 'boolean', 'multi_day public')
),
expected as (
    select source_table, type, data_type, unnest(string_split(names, ' ')) as attribute
    from (select *, unnest(string_split(types, ' ')) as type from declared)
),
scalars as (
    select
        source_table, raw_id, attribute, type, id, data_type,
        json_object('v', json_extract(d.attributes, '/' || attribute)) as attributes
    from resource_deliveries as d
    join expected using (source_table, type)
)
select source_table, raw_id, attribute, type, id, 'ill_typed' as problem, @attr(v) as bad_value
from scalars
where @attr(v) is not null and case data_type
    when 'boolean' then @boolean(v) is null
    when 'bigint' then @bigint(v) is null
    when 'date' then @date(v) is null
    when 'timestamp' then @timestamp(v) is null
end
union all
select source_table, raw_id, '*', type, id, 'malformed', null
from resource_deliveries
where source_table <> 'pco_lookups' and attribute_text is not null
    and json_type(attributes) is distinct from 'OBJECT'
