select
    cells.region,
    cells.total_count,
    count(*) as area_cells,
    sum(near.total_count)::bigint as area_count,
    round(1e4 * sum(near.hazard_count) / area_count) / 100 as area_risk_index,
    round(1e4 * sum(near.landmark_count) / area_count) / 100 as area_tourism_index
from cells
join cells as near
    on near.cell_row between cells.cell_row - 1 and cells.cell_row + 1
    and near.cell_column between cells.cell_column - 1 and cells.cell_column + 1
group by cells.region, cells.total_count
