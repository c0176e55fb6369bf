select
    row_number() over (order by total_count desc, region)::int as position,
    * exclude (cell_row, cell_column, risk_level)
from cells
where total_count >= 10
