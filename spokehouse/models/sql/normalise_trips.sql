select
    rental_id, bike_id,
    nullif(regexp_replace(bike_model, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '')
        as bike_model,
    start_date, end_date, start_station_id, start_station_name, end_station_id, end_station_name,
    duration as duration_sec,
    round(duration / 60, 2) as duration_min
from cycle_hire
