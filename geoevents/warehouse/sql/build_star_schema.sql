select
    category as category_name,
    count(*) as fact_rows,
    count(distinct (lat, lon, name, date)) as distinct_events,
    count(*) filter (located) as located_rows,
    count(event_date) as dated_rows,
    count(distinct (lat, lon)) filter (located) as distinct_locations,
    count(distinct event_date) as distinct_dates
from records
group by category
