with routes as (
    select trip_segment, start_station_id, end_station_id, straight_line_km,
        sum(trip_count)::bigint as trips
    from mart_route_volume
    group by all
)
select
    there.trip_segment,
    row_number() over (
        partition by there.trip_segment
        order by there.trips desc, there.start_station_id, there.end_station_id
    ) as rank,
    there.start_station_id, there.end_station_id,
    there.trips as trip_count,
    coalesce(back.trips, 0) as reverse_trips,
    there.straight_line_km
from routes as there
left join routes as back
    on back.trip_segment = there.trip_segment
    and back.start_station_id = there.end_station_id
    and back.end_station_id = there.start_station_id
qualify rank <= 15
