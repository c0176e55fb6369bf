select
    row_number() over (order by count(*) desc, category_group)::int as position,
    category_group,
    count(*) as event_count
from records
where category is not null
group by category_group
