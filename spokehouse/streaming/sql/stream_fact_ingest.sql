select
    rental_id, bike_id, start_date, end_date, start_station_id, end_station_id, duration_sec,
    trip_segment, season, disruption_type
from fact_rentals
