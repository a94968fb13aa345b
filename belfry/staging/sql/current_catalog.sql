-- The current delivery of each group, team, course and event.
select * from es_catalog
qualify row_number() over (
    partition by feed, id order by lastupdated desc nulls last, extracted_at desc, raw_id desc
) = 1
