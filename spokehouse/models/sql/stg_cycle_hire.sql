select
    rental_id, bike_id, bike_model, start_date, end_date,
    coalesce(start_station_id, resolved_id) as start_station_id,
    start_station_name,
    start_station_id is null and resolved_id is not null as start_id_was_resolved,
    end_station_id, end_station_name, duration_sec, duration_min, columns('^is_')
from flag_trips
left join station_name_map on station_name = start_station_name
