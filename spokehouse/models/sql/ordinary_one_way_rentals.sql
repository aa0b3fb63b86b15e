select * from fact_rentals where start_station_id <> end_station_id and duration_sec <= 86400
