with frame_rows (frame, counted) as (
    select 'categories', count(*) from records where category is not null group by category
    union all
    select 'groups', count(*) from records where category is not null group by category_group
    union all
    select 'map', event_count from heatmap
    union all
    (select 'top_cells', event_count from heatmap order by event_count desc limit 20)
    union all
    select 'annual', sum(event_count) from trends where year >= 1950 group by year, category_group
    union all
    select 'seasons', sum(event_count) from trends group by season, category_group
    union all
    (
        select 'changes', event_count
        from trends
        where year >= 2000 and yoy_change_pct is not null
        order by year desc, category_name, month
        limit 100
    )
    union all
    select 'regions', total_count from cells where total_count >= 10
    union all
    select 'risk_levels', sum(total_count) from cells where total_count >= 10 group by risk_level
)
select frame, count(counted) as row_count, coalesce(sum(counted), 0)::bigint as event_total
from unnest(
    ['categories', 'groups', 'map', 'top_cells', 'annual', 'seasons', 'changes', 'regions', 'risk_levels']
) as frames (frame)
left join frame_rows using (frame)
group by frame
