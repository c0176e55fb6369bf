select
    source_authority,
    quarter(event_date)::int as quarter,
    dayofweek(event_date)::int as day_of_week,
    count(*) as event_count,
    count(distinct region) as region_count,
    min(event_date) as first_date,
    max(event_date) as last_date
from records
where category is not null and event_date is not null
group by all
