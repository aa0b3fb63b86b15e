select
    station_id,
    date_trunc('hour', moved_at) as hour_start,
    sum(departures)::bigint as departures,
    sum(arrivals)::bigint as arrivals,
    sum(departures - arrivals)::bigint as net_flow
from station_flow_legs
where moved_at is not null
group by all
