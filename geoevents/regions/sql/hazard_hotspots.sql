with shares as (select *, hazard_count / total_count as x from cells),
judged as (
    select *, count(*) over () as n, avg(x) over () as m, stddev_pop(x) over () as s, count(distinct x) over () as xs
    from shares
)
select
    own.region,
    count(*) as area_cells,
    case
        when xs > 1 and area_cells < n
            then (sum(near.x) - m * area_cells) / (s * sqrt((n * area_cells - area_cells ** 2) / (n - 1)))
    end as z_score,
    case when z_score > 1.96 then 'hot' when z_score < -1.96 then 'cold' else 'none' end as spot
from judged as own
join shares as near
    on near.cell_row between own.cell_row - 1 and own.cell_row + 1
    and near.cell_column between own.cell_column - 1 and own.cell_column + 1
group by own.region, n, m, s, xs
