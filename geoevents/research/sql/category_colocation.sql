with present as (
    select region, category, count(*) over (partition by category) / (select count(*) from cells) as share
    from (select distinct region, category from records where located and category is not null)
),
sets (category_a, category_b, category_c, by_chance) as (
    select a.category, b.category, null, a.share * b.share
    from present as a
    join present as b on a.region = b.region and a.category < b.category
    union all
    select a.category, b.category, c.category, a.share * b.share * c.share
    from present as a
    join present as b on a.region = b.region and a.category < b.category
    join present as c on b.region = c.region and b.category < c.category
)
select
    category_a,
    category_b,
    category_c,
    count(*) as cell_count,
    count(*) / (select count(*) from cells) / by_chance as lift
from sets
group by category_a, category_b, category_c, by_chance
having count(*) * 100 >= (select count(*) from cells)
