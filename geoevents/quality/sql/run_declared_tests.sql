with nulls as (
    select
        count(*) filter (category is null) as categories,
        count(*) filter (latitude is null) as latitudes,
        count(*) filter (longitude is null) as longitudes
    from raw_places
),
expected (table_name, column_name, test_name, violations) as (
    values
        ('stg', 'category', 'not_null', (select categories from nulls)),
        ('stg', 'latitude', 'not_null', (select latitudes from nulls)),
        ('stg', 'longitude', 'not_null', (select longitudes from nulls)),
        ('dim_category', 'category_id', 'not_null', 0),
        ('dim_category', 'category_id', 'unique', 0),
        ('dim_category', 'category_name', 'not_null', (select least(categories, 1) from nulls)),
        ('dim_category', 'category_name', 'unique', 0),
        ('dim_date', 'date_id', 'not_null', 0),
        ('dim_date', 'date_id', 'unique', 0),
        ('dim_date', 'full_date', 'not_null', 0),
        ('dim_date', 'full_date', 'unique', 0),
        ('dim_location', 'location_id', 'not_null', 0),
        ('dim_location', 'location_id', 'unique', 0),
        ('fct_events', 'event_id', 'not_null', 0),
        ('fct_events', 'category_id', 'not_null', (select categories from nulls)),
        ('fct_events', 'category_id', 'relationships', 0)
)
select *, violations = 0 as passed from expected
