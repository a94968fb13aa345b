-- Every window of 35 words is spelled out and counted.
with texts as materialized (
    select row_number() over () as line, doc_id,
        regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
),
words as materialized (
    select line, unnest(words) as word, generate_subscripts(words, 1) as place from texts
),
windows as (
    select line, place, word,
        if(count(*) over ahead = 35, string_agg(word, ' ') over ahead, null) as phrase
    from words
    window ahead as (partition by line order by place rows between current row and 34 following)
),
counted as (
    select line, place, word, count(phrase) over (partition by phrase) > 1 as recurs from windows
),
judged as (
    select *, bool_or(recurs) over (partition by line order by place rows 34 preceding) as removed
    from counted
)
select
    doc_id,
    count(word) as n_words,
    count(word) filter (removed) as n_removed,
    sha256(ifnull(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from texts left join judged using (line)
group by line, doc_id
