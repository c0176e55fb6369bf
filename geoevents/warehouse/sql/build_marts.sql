with mart_rows (mart, category_group, counted) as (
    select 'geo_heatmap', category_group, event_count from heatmap
    union all
    select 'time_trends', category_group, event_count from trends
    union all
    select 'region_comparison', 'all', total_count from cells
    union all
    select 'region_profile', category_group, count(*)
    from records
    where located and category is not null
    group by region, category, category_group
)
select mart, category_group, count(*) as row_count, sum(counted)::bigint as event_total, max(counted) as largest_count
from mart_rows
group by all
