select
    *,
    duration_sec is null and end_date is null as is_incomplete_trip,
    (duration_sec < 1) is true as is_invalid_duration,
    (end_date < start_date) is true as is_end_before_start,
    contains(lower(end_station_name), 'workshop') as is_maintenance_trip,
    if(is_maintenance_trip, false, duration_sec > 86400) as is_anomalous_duration,
    end_station_id is null and end_station_name is not null as is_missing_end_id,
    end_station_id is null and not is_missing_end_id and end_date is not null as is_ghost_end,
    bike_id is null as is_unknown_bike
from normalise_trips
