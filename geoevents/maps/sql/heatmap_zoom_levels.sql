with tiles as (
    select
        step,
        floor(cell_row / step)::int as tile_row,
        floor(cell_column / step)::int as tile_column,
        category_group,
        count(*) as event_count
    from (select *, unnest([1, 5, 25]) as step from records where on_globe and category is not null)
    group by all
),
measured as (select *, radians(0.2 * step) as side, side * tile_row as south from tiles)
select
    * exclude (side, south),
    case
        when tile_row * step < 450 then 1000 * event_count / (6371 ** 2 * side * (sin(south + side) - sin(south)))
    end as per_1000_km2
from measured
