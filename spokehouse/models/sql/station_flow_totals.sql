select
    station_id,
    sum(departures)::bigint as total_departures,
    sum(arrivals)::bigint as total_arrivals,
    total_departures - total_arrivals as net_outflow,
    100 * net_outflow / count(*) as imbalance_pct
from station_flow_legs
group by station_id
