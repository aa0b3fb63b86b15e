select
    station_name, latitude, longitude,
    sum(departures)::bigint as total_nightlife_departures,
    round(avg(round(10 * avg_duration_min))) / 10 as avg_duration_min,
    row_number() over (
        order by sum(departures) desc, station_name, latitude nulls last, longitude nulls last
    ) as place
from mart_nightlife_demand
where station_name is not null
group by station_name, latitude, longitude
