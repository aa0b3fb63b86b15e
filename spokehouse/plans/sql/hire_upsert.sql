select
    rental_id, duration, bike_id, bike_model, start_date, end_date, start_station_id,
    start_station_name, end_station_id, end_station_name, update_id
from (
    select * from cycle_hire where rental_id not in (select rental_id from hire_updates)
    union all by name
    select * from hire_updates
    qualify row_number() over (partition by rental_id order by received_at desc, update_id desc) = 1
)
