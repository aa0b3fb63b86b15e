with taken as (
    select *, count(*) over (partition by start_station_id) as departures
    from fact_rentals where is_round_trip is not null and not is_anomalous_duration
)
select
    start_station_id as station_id,
    row_number() over (order by count(*) desc, start_station_id) as rank,
    name as station_name, latitude, longitude, departures,
    count(*) as round_trips,
    round(1000 * count(*) / departures) / 10 as round_trip_pct,
    round(1000 * count(*) / sum(count(*)) over ()) / 10 as network_pct,
    count(*) filter (trip_segment = 'leisure') as leisure_trips,
    count(*) filter (is_weekend) as weekend_trips,
    count(*) filter (season = 'Summer') as summer_trips,
    count(*) filter (season = 'Winter') as winter_trips,
    sum((duration_min * 100)::hugeint + 5) // (10 * count(*)) / 10 as avg_duration_min,
    (quantile_disc(duration_sec, 0.5) + 3) // 6 / 10 as median_duration_min
from taken left join cycle_stations on id = start_station_id
where is_round_trip
group by start_station_id, name, latitude, longitude, departures
