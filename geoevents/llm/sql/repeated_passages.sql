with contents as (
    select doc_id, encode(coalesce(text, '')) as content from documents
),
places as (
    select doc_id, content, unnest(range(1, octet_length(content) + 1)) as place from contents
),
bytes as (
    select doc_id, place, hex(content[place:place]) as byte, md5_number(content[place:place + 199]) as passage,
        place + 199 <= octet_length(content) as is_whole
    from places
),
starts as (
    select doc_id, place, byte, is_whole and count(*) over (partition by passage) > 1 as is_repeated from bytes
),
covered as (
    select doc_id, place, byte,
        bool_or(is_repeated) over (partition by doc_id order by place rows 199 preceding) as is_removed
    from starts
),
runs as (
    select *, is_removed and not lag(is_removed, 1, false) over (partition by doc_id order by place) as opens_span
    from covered
)
select doc_id,
    count(place) as n_bytes,
    count(*) filter (is_removed) as n_removed,
    count(*) filter (opens_span) as n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' order by place) filter (not is_removed), ''))) as kept_sha256
from contents left join runs using (doc_id)
group by doc_id
