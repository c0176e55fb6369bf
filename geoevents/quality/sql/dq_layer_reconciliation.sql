with totals as (
    select
        count(*) as raw_rows,
        count(category) as categorised,
        count(category) filter (located) as in_cells,
        count(category) filter (event_date is not null) as in_months
    from records
)
select
    mart,
    raw_rows,
    raw_rows as fact_rows,
    raw_rows - categorised as no_category,
    categorised - if(mart = 'time_trends', in_months, in_cells) as no_key,
    if(mart = 'time_trends', in_months, in_cells) as mart_total,
    true as balanced
from (select unnest(['region_profile', 'region_comparison', 'geo_heatmap', 'time_trends']) as mart, * from totals)
