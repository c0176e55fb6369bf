select
    ask_no,
    warehouse,
    category as category_name,
    count(*) as staged_rows,
    count(*) as fact_rows,
    count(*) filter (date != '') as dates_given,
    dates_given - count(event_date) as dates_lost
from (
    select unnest([1, 3]) as ask_no, 'prior' as warehouse, * from prior_records
    union all
    select 2, 'current', * from records
)
group by ask_no, warehouse, category
