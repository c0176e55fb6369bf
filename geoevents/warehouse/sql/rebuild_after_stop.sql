select
    stage,
    category_group,
    count(*) as fact_events,
    count(region) as heatmap_events,
    count(event_date) as trend_events
from (select 'stopped' as stage, * from prior_records union all select 'restarted', * from records)
where category is not null
group by all
