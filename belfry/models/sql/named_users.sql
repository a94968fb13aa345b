-- Users with their names and email as compared, and how many users have that name.
select *, @norm(username) as email, count(*) over (partition by first_key, last_key) as namesakes
from (select *, @norm(first_name) as first_key, @norm(last_name) as last_key from stage_es_users)
