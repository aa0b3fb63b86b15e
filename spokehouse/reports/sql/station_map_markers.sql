select
    * exclude (place),
    min(place) over (partition by station_name) <= 15 as is_top,
    least(greatest(abs(net_outflow) / 800, 5), 22) as radius
from (
    select *, row_number() over (order by abs(net_outflow) desc, station_id) as place
    from station_feed
)
