select
    start_station_id as station_id,
    start_station_name as station_name,
    hour(start_date) as hour_of_day,
    dayofweek(start_date) + 1 as day_of_week,
    dayname(start_date) || ' Night' as night_label,
    season,
    count(*) as departures,
    sum((duration_min * 100)::hugeint + 5) // (10 * count(duration_min)) / 10 as avg_duration_min,
    count(*) filter (is_round_trip) as round_trips
from fact_rentals
where trip_segment = 'nightlife' and start_station_id is not null
group by all
