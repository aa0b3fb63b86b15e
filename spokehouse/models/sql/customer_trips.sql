select * from stg_cycle_hire
where is_maintenance_trip is false
    and not (is_incomplete_trip or is_invalid_duration or is_end_before_start or is_ghost_end)
