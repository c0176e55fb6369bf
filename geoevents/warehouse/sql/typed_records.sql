select
    category,
    name,
    lat as latitude,
    lon as longitude,
    event_date,
    case
        when located then 'ok'
        when coalesce(records.latitude, '') in ('', 'None') then 'missing'
        when coalesce(records.longitude, '') in ('', 'None') then 'missing'
        else 'unusable'
    end as coordinate_status,
    case
        when coalesce(date, '') = '' then 'missing'
        when not regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then 'bad_shape'
        when try_cast(date[:4] as int) not between 1000 and 2100 then 'out_of_range'
        when event_date is null then 'impossible'
        else 'ok'
    end as date_status
from records
