with choices (filter_name, choice) as (
    select 'group', category_group from heatmap union select 'category', category_name from trends
)
select filter_name, row_number() over (partition by filter_name order by choice)::int as position, choice from choices
union all
values ('group', 0, 'All Groups'), ('category', 0, 'All Categories')
