select
    route_stats.*,
    a.latitude as start_lat, a.longitude as start_lon,
    b.latitude as end_lat, b.longitude as end_lon,
    round(km, 2) as straight_line_km
from route_stats
left join station_distances using (start_station_id, end_station_id)
left join cycle_stations as a on a.id = start_station_id
left join cycle_stations as b on b.id = end_station_id
