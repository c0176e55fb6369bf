select
    selected_category,
    row_number() over (partition by selected_category order by year desc, category_name, month)::int as position,
    year,
    month,
    category_name,
    event_count,
    yoy_change_pct
from (select category_name as selected_category, * from trends union all select null, * from trends)
where year >= 2000 and yoy_change_pct is not null
qualify position <= 100
