select
    date_trunc('month', start_date) as month_start,
    season,
    count(distinct start_station_id) as active_start_stations,
    count(distinct end_station_id) as active_end_stations,
    count(distinct bike_id) as unique_bikes
from fact_rentals
group by all
