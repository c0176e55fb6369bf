with unknown as (
    select
        category as category_name,
        count(*) as record_count,
        trim(regexp_replace(lower(category), '[[:space:]_-]+', '_', 'g'), '_') as evened
    from records
    where category_group = 'other'
    group by category
)
select
    category_name,
    record_count,
    category as suggested_category,
    -- DuckDB counts edits in bytes, so any other character stands in as one byte that no known category has.
    levenshtein(regexp_replace(evened, '[^a-z_]', '?', 'g'), category)::int as edits
from unknown
join catalogue on abs(length(evened) - length(category)) <= 2
where edits <= 2
qualify row_number() over (partition by category_name order by edits, category) = 1
