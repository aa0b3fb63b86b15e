select
    coalesce(model_category, 'Unknown') as model_category,
    trip_segment,
    count(*) as trips,
    sum(km) as total_km,
    sum(duration_sec) / 3600 as total_hours,
    total_km / total_hours as speed_kmh
from ordinary_one_way_rentals
join station_distances using (start_station_id, end_station_id)
left join dim_bike using (bike_id)
where km is not null
group by 1, 2
