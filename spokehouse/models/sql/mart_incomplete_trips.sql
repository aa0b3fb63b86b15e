select
    open.rental_id, open.bike_id, open.start_date, open.start_station_id,
    next_start_date, next_station_id,
    case
        when open.rental_id in (select rental_id from cycle_hire where end_date is not null)
            then 'closed_elsewhere'
        when open.bike_id is null then 'unknown_bike'
        when next_start_date is not null then 'reappeared'
        else 'missing'
    end as status
from (select * from cycle_hire where duration is null and end_date is null) as open
left join lateral (
    select later.start_date as next_start_date, later.start_station_id as next_station_id
    from cycle_hire as later
    where later.bike_id = open.bike_id
        and later.rental_id <> open.rental_id
        and later.start_date > open.start_date
    order by later.start_date, later.start_station_id nulls last
    limit 1
) on true
