select primary_source, es_match_method, es_match_confidence, count(*) as person_count
from dim_person
group by all
