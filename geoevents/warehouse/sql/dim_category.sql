select distinct
    category as category_name,
    coalesce(category_group, 'other') as category_group,
    coalesce(source_authority, 'Unknown') as source_authority
from records
