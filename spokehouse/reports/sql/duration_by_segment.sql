select
    row_number() over (order by avg_min desc, trip_segment) as rank,
    *,
    avg(avg_min) over () as overall_mean_min
from (
    select trip_segment, sum((duration_min * 100)::hugeint + 5) // (10 * count(*)) / 10 as avg_min,
        count(*) as trips
    from fact_rentals
    where duration_sec <= 86400
    group by trip_segment
)
