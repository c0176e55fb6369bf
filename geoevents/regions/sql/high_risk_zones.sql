with recursive risky as (select * from cells where risk_level = 'High Risk (>50%)'),
links as (
    select a.region as here, b.region as there
    from risky as a
    join risky as b
        on b.cell_row between a.cell_row - 1 and a.cell_row + 1
        and b.cell_column between a.cell_column - 1 and a.cell_column + 1
),
reached (region, other) as (
    select region, region from risky union select region, there from reached join links on other = here
)
select
    region,
    zone,
    count(*) over (partition by zone) as zone_cells,
    sum(hazard_count) over (partition by zone)::bigint as zone_hazards
from (select region, min(other) as zone from reached group by region)
join risky using (region)
