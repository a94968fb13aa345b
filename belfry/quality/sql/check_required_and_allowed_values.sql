select
    'stage_churches.church_sk' as subject, 'missing' as problem, church_code as record_id,
    null::varchar as bad_value
from stage_churches where church_sk is null
union all
select 'stage_villages.church_code', 'missing', village_id, null
from stage_villages where church_code is null
union all
select 'stage_roster.village_id', 'missing', person_local_id, null
from stage_roster where village_id is null
union all
select 'stage_roster.choice_label', 'missing', person_local_id, null
from stage_roster where choice_label is null
union all
select 'stage_submissions.village_id', 'missing', submission_id, null
from stage_submissions where village_id is null
union all
select 'stage_submissions.gathering_date', 'missing', submission_id, null
from stage_submissions where gathering_date is null
union all
select 'stage_churches.status', 'not_allowed', church_code, status
from stage_churches where status not in ('not_built', 'active', 'paused', 'closed')
union all
select 'stage_roster.name_completeness', 'not_allowed', person_local_id, name_completeness
from stage_roster where name_completeness not in ('full', 'partial')
union all
select 'stage_submissions.status', 'not_allowed', submission_id, status
from stage_submissions where status not in ('processed', 'pending', 'error')
