select * from flag_trips
where bike_id is not null
    and is_maintenance_trip is false
    and not (is_incomplete_trip or is_invalid_duration or is_ghost_end)
