select
    row_number() over (order by count(*) desc, trip_segment) as rank,
    trip_segment,
    count(*) as trip_count,
    round(1000 * count(*) / (select count(*) from fact_rentals)) / 10 as pct
from fact_rentals
group by trip_segment
