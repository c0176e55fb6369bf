with counted as (select *, count(*) over (partition by region) as cell_count from records where located)
select
    own.lat as latitude,
    own.lon as longitude,
    own.cell_count,
    split_part(own.region, ':', 2) || ':' || split_part(own.region, ':', 1) as swapped_region,
    coalesce(mirror.cell_count, 0) as swapped_cell_count,
    count(*) as record_count,
    if(abs(own.lat) > 90, 'impossible_latitude', 'busier_mirror') as reason
from counted as own
left join (select distinct cell_row, cell_column, cell_count from counted) as mirror
    on mirror.cell_row = own.cell_column and mirror.cell_column = own.cell_row
where abs(own.lon) <= 90 and abs(own.lat) <= 180 and (abs(own.lat) > 90 or mirror.cell_count >= 10 * own.cell_count)
group by all
