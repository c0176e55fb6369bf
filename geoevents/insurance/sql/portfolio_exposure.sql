with insured as (
    select
        portfolio_id,
        coalesce(risk_level, 'Unrated') as risk_level,
        coalesce(insured_value, 0) as amount,
        sum(amount) over (partition by portfolio_id) as in_portfolio,
        if(located, sum(amount) over (partition by portfolio_id, region), null) as in_cell
    from sites
    left join cells using (region)
    where purpose = 'insurance'
)
select
    portfolio_id,
    risk_level,
    count(*) as site_count,
    sum(amount)::bigint as insured_total,
    round(1e4 * insured_total / nullif(in_portfolio, 0)) / 100 + 0 as portfolio_pct,
    max(in_cell)::bigint as peak_cell_value
from insured
group by portfolio_id, risk_level, in_portfolio
