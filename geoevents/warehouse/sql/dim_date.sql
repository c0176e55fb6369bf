select distinct
    event_date as full_date,
    year(event_date)::int as year,
    month(event_date)::int as month,
    day(event_date)::int as day,
    quarter(event_date)::int as quarter,
    dayofweek(event_date)::int as day_of_week,
    ['winter', 'spring', 'summer', 'autumn'][month % 12 // 3 + 1] as season
from records
where event_date is not null
