-- Every document is taken apart on its own.
with recursive raw as (
    select 'pco_people' as source_table, * from pco_people
    union all select 'pco_activity', * from pco_activity
    union all select 'pco_lookups', * from pco_lookups
),
documents as (
    select source_table, raw_id, 'attributes' as path, attributes as text from raw
    union all select source_table, raw_id, 'relationships', relationships from raw
),
nodes as (
    select source_table, raw_id, path, if(json_valid(text), text, null)::json as content
    from documents
    where text is not null
    union all
    select
        source_table, raw_id,
        n.path || if(json_type(n.content) = 'ARRAY', '[]', '.' || child.key),
        coalesce(child.value, 'null'::json)
    from nodes as n, json_each(n.content) as child
    where json_type(n.content) in ('OBJECT', 'ARRAY')
)
select
    source_table, type, path,
    case
        when content is null then 'malformed'
        when json_type(content) = 'VARCHAR' then 'string'
        when json_type(content) in ('BIGINT', 'UBIGINT', 'DOUBLE') then 'number'
        else lower(json_type(content))
    end as json_type,
    count(distinct raw_id) as row_count,
    count(distinct id) as record_count,
    min(extracted_at) as first_extracted_at,
    max(extracted_at) as last_extracted_at,
    coalesce(list_contains(paths, path), false) as is_declared
from nodes
join raw using (source_table, raw_id)
left join declared_fields using (source_table, type)
group by all
