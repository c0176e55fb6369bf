with hits as (
    select distinct site_id, portfolio_id, coalesce(insured_value, 0) as amount, r.event_date as hit_date
    from sites as s
    join records as r on r.lat between s.lat - 0.2 and s.lat + 0.2
    where s.on_globe and purpose = 'insurance' and r.on_globe and r.category_group = 'hazard'
        and year(r.event_date) between 1950 and 2025
        and 2 * 6371 * asin(least(1, list_distance(s.xyz, r.xyz) / 2)) <= 20
),
days as (select portfolio_id, hit_date, sum(amount)::bigint as exposure, count(*) as site_count from hits group by all),
years as (
    select
        portfolio_id,
        year(hit_date)::int as year,
        count(*) as hit_days,
        first(hit_date order by exposure desc, hit_date) as worst_date,
        max(exposure) as worst_exposure,
        first(site_count order by exposure desc, hit_date) as worst_sites
    from days
    group by all
)
select *, 76 / count(*) over (partition by portfolio_id order by worst_exposure desc) as return_period_years
from years
