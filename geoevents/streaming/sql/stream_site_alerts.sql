with nearby as (
    select
        site_id,
        timezone('UTC', coalesce(reported_at, received_at))::date as alert_date,
        2 * 6371 * asin(least(1, list_distance(s.xyz, m.xyz) / 2)) as km
    from sites as s
    join messages as m on m.lat between s.lat - 0.2 and s.lat + 0.2
    where s.on_globe and m.on_globe and m.category_group = 'hazard' and km <= 20
)
select site_id, alert_date, count(*) as message_count, min(km) as nearest_km from nearby group by all
