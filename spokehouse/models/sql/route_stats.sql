select
    start_station_id, start_station_name, end_station_id, end_station_name, trip_segment,
    count(*) as trip_count,
    sum((duration_min * 100)::hugeint + 5) // (10 * count(*)) / 10 as avg_duration_min,
    (quantile_disc(duration_sec, 0.5) + 3) // 6 / 10 as median_duration_min,
    count(*) filter (season = 'Summer') as summer_trips,
    count(*) filter (season = 'Winter') as winter_trips,
    count(*) filter (is_weekend) as weekend_trips
from ordinary_one_way_rentals
group by all
