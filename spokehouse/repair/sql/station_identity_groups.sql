with recursive pairs as (
    select * from (select * from station_mentions union select id, name from cycle_stations)
    where station_id is not null and station_name <> ''
),
reachable(station_id, other) as (
    select station_id, station_id from pairs
    union
    select reachable.station_id, onward.station_id
    from reachable
    join pairs as here on here.station_id = reachable.other
    join pairs as onward on onward.station_name = here.station_name
)
select
    reachable.station_id,
    min(other) as group_id,
    count(distinct other) as group_ids,
    count(distinct station_name) as group_names
from reachable
join pairs on pairs.station_id = other
group by reachable.station_id
