select hour_of_day, day_type, sum(departures)::bigint as total_departures
from mart_station_demand
group by all
