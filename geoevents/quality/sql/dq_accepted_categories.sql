select
    category as category_name,
    count(*) as record_count,
    round(1e4 * count(*) / (select count(*) from raw_places)) / 100 as record_pct
from records
where category_group = 'other'
group by category
