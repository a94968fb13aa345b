with keyed as (
    select 'stage_churches.church_code' as subject, church_code as key_value, to_json(t) as content
    from stage_churches as t
    union all
    select 'stage_churches.church_sk', church_sk::varchar, to_json(t) from stage_churches as t
    union all
    select 'stage_villages.village_id', village_id, to_json(t) from stage_villages as t
    union all
    select 'stage_roster.person_local_id', person_local_id, to_json(t) from stage_roster as t
    union all
    select 'stage_submissions.submission_id', submission_id, to_json(t) from stage_submissions as t
)
select subject, key_value, count(*) as row_count, count(distinct content) as variants
from keyed
where key_value is not null
group by all
having count(*) > 1
