select
    category_name as selected_category,
    season,
    list_position(['winter', 'spring', 'summer', 'autumn'], season) as sort_key,
    category_group,
    sum(event_count)::bigint as event_count
from trends
group by season, category_group, rollup (category_name)
