select date_trunc('week', timezone('America/Los_Angeles', logged_at))::date as week_start, *
from (
    select
        @sheet_time(s.logged_at) as logged_at,
        @norm(s.severity) as severity,
        @text(s.context) as context,
        @text(s.church_code) as church_code,
        @text(s.village_id) as village_id,
        @text(s.message) as message,
        @text(s.payload) as payload
    from sheet_errors as s
)
where severity in ('warn', 'error')
