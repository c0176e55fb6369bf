select risk_level, count(*) as region_count, sum(total_count)::bigint as total_events
from cells
where total_count >= 10
group by risk_level
