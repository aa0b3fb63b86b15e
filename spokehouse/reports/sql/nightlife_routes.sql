select
    start_station_name, end_station_name,
    count(*) as trip_count,
    sum((duration_min * 100)::hugeint + 5) // (10 * count(duration_min)) / 10 as avg_duration_min
from fact_rentals
where trip_segment = 'nightlife' and start_station_id <> end_station_id
group by all
