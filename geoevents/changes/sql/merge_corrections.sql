with winners as (
    select *
    from corrections
    qualify row_number() over (
        partition by category, lat, lon, name, date order by issued_at desc, correction_id desc
    ) = 1
)
select category, latitude, longitude, name, description, date from winners where change_kind = 'upsert'
union all
select category, latitude, longitude, name, description, date
from records
anti join winners
    on records.category is not distinct from winners.category
    and records.lat is not distinct from winners.lat
    and records.lon is not distinct from winners.lon
    and records.name is not distinct from winners.name
    and records.date is not distinct from winners.date
