select category_name as selected_category, year, category_group, sum(event_count)::bigint as event_count
from trends
where year >= 1950
group by year, category_group, rollup (category_name)
