with spelt as (
    select
        category,
        event_date,
        trim(date, ' ' || chr(9) || chr(10) || chr(13)) as bare,
        case
            when regexp_full_match(bare, '[0-9]{4}') then [bare, '1', '1']
            when regexp_full_match(bare, '[0-9]{4}-[0-9]{2}') then [bare[:4], bare[6:], '1']
            when regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?')
                then string_split(bare[:10], '-')
            when regexp_full_match(bare, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                then list_select(string_split(bare, '/'), [3, 1, 2])
        end as parts
    from records
    where category is not null
)
select
    category as category_name,
    year(try(make_date(parts[1]::int, parts[2]::int, parts[3]::int)))::int as year,
    count(event_date) as valid_count,
    count(*) - count(event_date) as recovered_count
from spelt
where year between 1000 and 2100
group by all
