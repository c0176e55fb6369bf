with recursive storms as (
    select *, dense_rank() over (order by event_date, region) as node
    from records
    where located and category in ('tornadoes', 'storm_events') and event_date is not null
),
nodes as (select distinct node, event_date, cell_row, cell_column from storms),
links as (
    select a.node as here, b.node as there
    from (select *, event_date + unnest([-1, 0, 1]) as near_date from nodes) as a
    join nodes as b on b.event_date = a.near_date
    where abs(a.cell_row - b.cell_row) <= 1 and abs(a.cell_column - b.cell_column) <= 1
),
reached (node, other) as (
    select node, node from nodes union select node, there from reached join links on other = here
)
select
    min(event_date) as first_date,
    arg_min(region, node) as first_region,
    max(event_date) as last_date,
    count(*) as event_count,
    count(*) filter (category = 'tornadoes') as tornado_count,
    count(distinct region) as region_count
from storms
join (select node, min(other) as outbreak from reached group by node) using (node)
group by outbreak
having count(*) >= 3
