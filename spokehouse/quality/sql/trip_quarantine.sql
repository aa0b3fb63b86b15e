select
    rental_id, bike_id, start_date, end_date, start_station_id, end_station_id, end_station_name,
    duration_sec,
    case
        when is_incomplete_trip then 'incomplete_trip'
        when is_maintenance_trip then 'maintenance_trip'
        when is_invalid_duration then 'invalid_duration'
        when is_end_before_start then 'end_before_start'
        when is_ghost_end then 'ghost_end'
        else 'missing_end_name'
    end as reason
from (select * from stg_cycle_hire except all select * from customer_trips)
