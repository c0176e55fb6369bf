select row_number() over (order by event_count desc, geo_hash, category_group)::int as position, *
from heatmap
qualify position <= 20
