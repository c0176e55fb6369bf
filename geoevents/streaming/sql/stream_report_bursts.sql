with paced as (
    select
        *,
        epoch_us(reported_at) - lag(epoch_us(reported_at)) over (partition by region order by reported_at) as pause
    from messages
    where located and category is not null and reported_at is not null
),
numbered as (
    select *, count(*) filter (pause > 3600e6) over (partition by region order by reported_at) as burst from paced
)
select
    region,
    min(reported_at) as first_at,
    max(reported_at) as last_at,
    count(*) as message_count,
    count(*) filter (category_group = 'hazard') as hazard_count,
    count(*) filter (category_group = 'anomaly') as anomaly_count
from numbered
group by region, burst
having count(*) >= 3
