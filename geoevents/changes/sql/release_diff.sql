with sides as (
    select
        category,
        lat,
        lon,
        name,
        date,
        coalesce(list(description order by description) filter (not is_new), []) as old_texts,
        coalesce(list(description order by description) filter (is_new), []) as new_texts
    from (select true as is_new, * from records union all select false, * from prior_records)
    group by category, lat, lon, name, date
)
select
    category,
    lat as latitude,
    lon as longitude,
    name,
    date,
    case when len(old_texts) = 0 then 'added' when len(new_texts) = 0 then 'removed' else 'changed' end as status,
    len(old_texts) as old_count,
    len(new_texts) as new_count
from sides
where old_texts is distinct from new_texts
