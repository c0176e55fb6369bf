with pairs as (
    select hazard_category, unnest(['ufo_sightings', 'bigfoot_sightings', 'haunted_places']) as anomaly_category
    from unnest(['tornadoes', 'storm_events', 'earthquakes', 'volcanoes', 'fireballs']) as kinds (hazard_category)
),
events as materialized (
    select row_number() over () as record_no, * from records where located and event_date is not null
),
met as (
    select a.record_no, h.category as hazard_category, bool_or(days < 0) as is_after, bool_or(days > 0) as is_before
    from (select *, unnest(range(-7, 8))::int as days from events where category_group = 'anomaly') as a
    join events as h on h.event_date = a.event_date + days
    where abs(a.cell_row - h.cell_row) <= 1 and abs(a.cell_column - h.cell_column) <= 1
    group by all
)
select
    hazard_category,
    anomaly_category,
    count(record_no) as anomaly_count,
    count(*) filter (is_after) as after_count,
    count(*) filter (is_before) as before_count
from pairs
left join events on category = anomaly_category
left join met using (record_no, hazard_category)
group by all
