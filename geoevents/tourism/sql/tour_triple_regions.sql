with offered as (
    select
        region,
        count(*) filter (category = 'caves') as cave_count,
        count(*) filter (category = 'megalithic_sites') as megalith_count,
        count(*) filter (category = 'thermal_springs') as spring_count,
        count(distinct (lat, lon)) as attraction_locations
    from records
    where category in ('caves', 'megalithic_sites', 'thermal_springs')
    group by region
    having count(distinct category) = 3
)
select offered.*, total_count, risk_index, tourism_index from offered join cells using (region)
