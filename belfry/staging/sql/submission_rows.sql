-- The cleaned forms, marking the row that counts for each id.
select
    @text(s.submission_id) as submission_id,
    @text(s.village_id) as village_id,
    @text(s.church_code) as church_code,
    @sheet_date(s.gathering_date) as gathering_date,
    @text(s.gathering_type) as gathering_type,
    @text(s.activity_label) as activity_label,
    @count(s.guest_count) as guest_count,
    @count(s.attendee_count) as reported_attendee_count,
    lower(@text(s.submitted_by)) as submitted_by,
    @sheet_time(s.submitted_at) as submitted_at,
    @sheet_time(s.processed_at) as processed_at,
    lower(@text(s.status)) as status,
    row_number() over (
        partition by @text(s.submission_id)
        order by
            s.submission_id desc, s.church_code desc, s.village_id desc, s.gathering_date desc,
            s.gathering_type desc, s.activity_label desc, s.guest_count desc,
            s.attendee_count desc, s.submitted_by desc, s.submitted_at desc, s.processed_at desc,
            s.status desc
    ) = 1 as is_kept
from sheet_submissions as s
where @text(s.submission_id) is not null
