select
    row_number() over (order by count(*) desc, category)::int as position,
    category as category_name,
    category_group,
    source_authority,
    count(*) as event_count
from records
where category is not null
group by category, category_group, source_authority
