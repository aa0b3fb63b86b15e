select
    left_at as from_station_id, start_station_id as to_station_id,
    count(*) as moves, count(distinct bike_id) as bikes, max(start_date) as last_move
from (
    select *, lag(rental_id) over journey as earlier_id, lag(end_station_id) over journey as left_at
    from (
        select distinct bike_id, start_date, rental_id, start_station_id, end_station_id
        from cycle_hire
        where bike_id is not null
    )
    window journey as (
        partition by bike_id
        order by start_date, rental_id, start_station_id nulls first, end_station_id nulls first
    )
)
where earlier_id <> rental_id and left_at <> start_station_id
group by all
