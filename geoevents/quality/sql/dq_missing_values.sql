select 'category' as column_name, * from raw_places where category is null
union all
select 'latitude', * from raw_places where latitude is null
union all
select 'longitude', * from raw_places where longitude is null
