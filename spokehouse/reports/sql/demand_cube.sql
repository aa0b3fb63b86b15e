select
    grouping(year, season, trip_segment, start_station_id) as level,
    year, season, trip_segment, start_station_id,
    count(*) as rentals,
    count(distinct bike_id) as bikes,
    coalesce(sum(duration_sec), 0)::bigint as total_sec
from (select *, year(start_date) as year from fact_rentals)
group by cube (year, season, trip_segment, start_station_id)
having count(*) > 0
