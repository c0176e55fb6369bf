select
    message_id,
    name as event_name,
    category as category_name,
    category_group,
    region as geo_hash,
    event_date as full_date,
    located and not exists (from records where lat = messages.lat and lon = messages.lon) as new_location
from messages
