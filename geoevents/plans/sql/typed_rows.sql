-- Continues a WITH clause that defines "source". Adds each row's values, cell, group and authority,
-- and its place on the unit sphere as xyz.
parsed as (
    select
        *,
        '[ \t\r\n]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*' as number_shape,
        try_cast(regexp_extract(latitude, '^' || number_shape || '$', 1) as double) as latitude_number,
        try_cast(regexp_extract(longitude, '^' || number_shape || '$', 1) as double) as longitude_number,
        if(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(date as date), null) as any_date
    from source
),
valued as (
    select
        * exclude (number_shape, latitude_number, longitude_number, any_date),
        if(abs(latitude_number) < 1e6, if(latitude_number = 0, 0, latitude_number), null) as lat,
        if(abs(longitude_number) < 1e6, if(longitude_number = 0, 0, longitude_number), null) as lon,
        if(year(any_date) between 1000 and 2100, any_date, null) as event_date
    from parsed
),
gridded as (
    select
        *,
        lat is not null and lon is not null as located,
        coalesce(abs(lat) <= 90 and abs(lon) <= 180, false) as on_globe,
        [
            cos(radians(coalesce(lat, 0))) * cos(radians(coalesce(lon, 0))),
            cos(radians(coalesce(lat, 0))) * sin(radians(coalesce(lon, 0))),
            sin(radians(coalesce(lat, 0)))
        ] as xyz,
        if(located, floor(lat / 0.2::double)::int, null) as cell_row,
        if(located, floor(lon / 0.2::double)::int, null) as cell_column
    from valued
)
select
    gridded.*,
    regexp_replace((cell_row * 0.2::double)::varchar, '\.0$', '')
        || ':' || regexp_replace((cell_column * 0.2::double)::varchar, '\.0$', '') as region,
    if(category is null, null, coalesce(known_group, 'other')) as category_group,
    if(category is null, null, coalesce(known_authority, 'Unknown')) as source_authority
from gridded
left join catalogue using (category)
