select
    station_id, day,
    sum(departures)::bigint as departures,
    sum(arrivals)::bigint as arrivals,
    greatest(0, -min(balance))::bigint as bikes_needed,
    greatest(0, max(balance))::bigint as free_docks_needed,
    bikes_needed + free_docks_needed > max(docks_count) as exceeds_docks
from (
    select *, moved_at::date as day,
        sum(arrivals - departures) over (partition by station_id, day order by moved_at) as balance
    from station_flow_legs
    where moved_at is not null
)
left join cycle_stations on id = station_id
group by station_id, day
