select *, (sum(est_trips) over (partition by year))::bigint as year_trips
from (
    select year(start_date) as year, start_station_id, end_station_id, count(*) as est_trips
    from one_way_hires
    group by all
)
qualify 500 * est_trips > year_trips
