with declared(test, subjects) as (
    values
        ('unique', [
            'churches.church_code', 'churches.church_sk', 'villages.village_id',
            'roster.person_local_id', 'submissions.submission_id'
        ]),
        ('not_null', [
            'churches.church_code', 'churches.church_sk', 'villages.village_id',
            'roster.person_local_id', 'submissions.submission_id', 'roster.choice_label',
            'submissions.gathering_date', 'villages.church_code', 'roster.village_id',
            'submissions.village_id', 'attendance_log.submission_id',
            'attendance_log.person_local_id'
        ]),
        ('relationships', [
            'villages.church_code', 'roster.village_id', 'submissions.village_id',
            'attendance_log.submission_id', 'attendance_log.person_local_id', 'roster.superseded_by'
        ]),
        ('accepted_values', ['churches.status', 'roster.name_completeness', 'submissions.status'])
),
offences(test, subject, weight) as (
    select 'unique', subject, 1 from check_repeated_keys
    union all
    select if(problem = 'missing', 'not_null', 'accepted_values'), subject, 1
    from check_required_and_allowed_values
    union all
    select 'relationships', subject, row_count from check_orphan_references
    union all
    select 'relationships', 'stage_villages.church_code', 1
    from stage_villages
    anti join stage_churches using (church_code)
    where church_code is not null
)
select
    split_part(d.subject, '.', 1) as model,
    split_part(d.subject, '.', 2) as column_name,
    d.test,
    ifnull(sum(weight), 0)::bigint as failures,
    failures = 0 as passed
from (select test, unnest(subjects) as subject from declared) as d
left join offences as o on o.test = d.test and o.subject = 'stage_' || d.subject
group by d.subject, d.test
