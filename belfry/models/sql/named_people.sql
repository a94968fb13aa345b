-- People with their names as compared, and how many people have that name.
select *, count(*) over (partition by first_key, last_key) as namesakes
from (select *, @norm(first_name) as first_key, @norm(last_name) as last_key from stage_people)
