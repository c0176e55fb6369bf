select
    category as category_name,
    count(*) as record_count,
    round(1e4 * count(*) filter (located) / count(*)) / 100 as located_pct,
    round(1e4 * count(*) filter (on_globe) / count(*)) / 100 as on_globe_pct,
    round(1e4 * count(event_date) / count(*)) / 100 as dated_pct,
    round(1e4 * count(*) filter (name != '') / count(*)) / 100 as named_pct,
    round(1e4 * count(*) filter (description != '') / count(*)) / 100 as described_pct,
    min(event_date) as first_date,
    max(event_date) as last_date
from records
group by category
