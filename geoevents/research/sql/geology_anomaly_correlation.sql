with pairs as (
    select geology_category, unnest(['ufo_sightings', 'bigfoot_sightings', 'haunted_places']) as anomaly_category
    from unnest(['earthquakes', 'volcanoes', 'thermal_springs']) as kinds (geology_category)
),
observed as (
    select
        pairs.*,
        region,
        count(*) filter (category = geology_category) as x,
        count(*) filter (category = anomaly_category) as y
    from pairs
    left join records on located and category is not null
    group by all
),
ranked as (
    select
        *,
        (rank() over by_x + count(*) over by_x) / 2 as x_rank,
        (rank() over by_y + count(*) over by_y) / 2 as y_rank
    from observed
    window
        by_x as (partition by geology_category, anomaly_category order by x),
        by_y as (partition by geology_category, anomaly_category order by y)
)
select
    geology_category,
    anomaly_category,
    count(region) as cell_count,
    count(*) filter (x > 0 and y > 0) as both_count,
    if(min(x) < max(x) and min(y) < max(y), corr(x, y), null) as pearson,
    if(min(x) < max(x) and min(y) < max(y), corr(x_rank, y_rank), null) as spearman
from ranked
group by geology_category, anomaly_category
