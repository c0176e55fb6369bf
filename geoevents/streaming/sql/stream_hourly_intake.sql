select
    to_timestamp(floor(epoch(coalesce(reported_at, received_at)) / 3600) * 3600) as hour_start,
    category_group,
    count(*) as message_count,
    count(*) filter (epoch_us(received_at) - epoch_us(reported_at) > 3600e6) as late_count,
    count(*) filter (not located) as unlocated_count
from messages
group by all
