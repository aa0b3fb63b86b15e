select bike_id from flag_trips
group by bike_id
having bike_id is not null and bool_or(is_maintenance_trip)
