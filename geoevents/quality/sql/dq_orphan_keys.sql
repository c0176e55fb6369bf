with releases as (select true as is_new, * from records union all select false, * from prior_records),
keyed (dimension, is_new, category, value) as (
    select 'category', is_new, category, category from releases where category is not null
    union all
    select 'location', is_new, category, lat || ' ' || lon from releases where located
    union all
    select 'date', is_new, category, date from releases where event_date is not null
),
judged as (select *, bool_and(is_new) over (partition by dimension, value) as is_orphan from keyed)
select
    dimension,
    category as category_name,
    count(*) as checked_records,
    count(*) filter (is_orphan) as orphan_records,
    count(distinct value) filter (is_orphan) as orphan_keys
from judged
where is_new
group by all
