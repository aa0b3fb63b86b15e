select 'cycle_hire' as model, 'rental_id' as column_name, rental_id::varchar as key_value
from cycle_hire
union all select 'cycle_stations', 'id', id::varchar from cycle_stations
union all select 'stg_cycle_hire', 'rental_id', rental_id::varchar from stg_cycle_hire
union all select 'stg_stations', 'id', id::varchar from stg_stations
union all select 'dim_date', 'date_id', date_id::varchar from dim_date
union all select 'dim_date', 'date', date::varchar from dim_date
union all select 'dim_station', 'station_id', station_id::varchar from dim_station
union all select 'dim_bike', 'bike_id', bike_id::varchar from dim_bike
union all select 'fact_rentals', 'rental_id', rental_id::varchar from fact_rentals
