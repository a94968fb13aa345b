-- Every delivered JSON record, with documents that are not valid JSON as null.
select *, @timestamp(updated_at) as updated_at
from (
    select
        source_table, raw_id, id, type, extracted_at, generation,
        attributes as attribute_text,
        if(json_valid(attributes), attributes, null) as attributes,
        if(json_valid(relationships), relationships, null) as relationships
    from (
        select 'pco_people' as source_table, * from pco_people
        union all select 'pco_activity', * from pco_activity
        union all select 'pco_lookups', * from pco_lookups
    )
)
