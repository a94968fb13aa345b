-- The current delivery of each JSON record.
select * from resource_deliveries
qualify row_number() over (
    partition by source_table, type, id
    order by updated_at desc nulls last, extracted_at desc, raw_id desc
) = 1
