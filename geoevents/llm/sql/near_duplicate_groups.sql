with recursive
worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
),
placed as (
    select doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place from worded
),
shingles as (
    select distinct doc_id,
        string_agg(word, ' ') over (partition by doc_id order by place rows between current row and 4 following) shingle
    from placed
    qualify place <= greatest(n_words - 4, 1)
),
sizes as (
    select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id
),
shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as common
    from shingles a join shingles b using (shingle)
    group by all
),
links as (
    select one, other
    from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
),
reachable(doc_id, reached) as (
    select doc_id, doc_id from documents
    union
    select doc_id, other from reachable join links on one = reached
)
select doc_id, n_shingles, min(reached) as component_id, doc_id = min(reached) as kept
from sizes join reachable using (doc_id)
group by doc_id, n_shingles
