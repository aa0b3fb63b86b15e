select
    draining.station_id as source_id,
    row_number() over (partition by draining.station_id order by round(km, 2), filling.station_id)
        as rank,
    filling.station_id as sink_id,
    round(km, 2) as distance_km,
    least(draining.net_outflow, -filling.net_outflow) as movable_bikes
from station_distances
join station_flow_study as draining on draining.station_id = start_station_id
join station_flow_study as filling on filling.station_id = end_station_id
where draining.flow_role = 'source' and filling.flow_role = 'sink' and km is not null
qualify rank <= 3
