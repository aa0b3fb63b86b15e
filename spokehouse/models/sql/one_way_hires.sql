select * from cycle_hire where start_station_id <> end_station_id
