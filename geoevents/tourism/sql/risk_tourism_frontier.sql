with rated as (select region, total_count, landmark_count, risk_index, tourism_index from cells where total_count >= 10)
select *
from rated
anti join rated as rival
    on rival.risk_index <= rated.risk_index
    and rival.tourism_index >= rated.tourism_index
    and rival.landmark_count >= rated.landmark_count
    and (rival.risk_index, rival.tourism_index, rival.landmark_count)
        != (rated.risk_index, rated.tourism_index, rated.landmark_count)
