select *, count(*) over same_id as copies, count(distinct record) over same_id as versions
from (
    select rental_id, duration, bike_id, bike_model, start_date, end_date, start_station_id,
        start_station_name, end_station_id, end_station_name
    from cycle_hire
) as record
window same_id as (partition by rental_id)
qualify row_number() over (
    same_id order by end_date desc, duration desc, bike_id desc, bike_model desc, start_date desc,
        start_station_id desc, start_station_name desc, end_station_id desc, end_station_name desc
) = 1
