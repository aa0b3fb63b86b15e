with paces as (
    select
        bike_id, total_rentals, total_hours_ridden,
        count(*) as recent_rentals,
        sum(duration_sec) / 3600 as recent_hours,
        least(today - first_seen::date + 1, 365) as observed,
        ceil(greatest(5000 - total_rentals, 0) * observed / recent_rentals) as by_rentals,
        ceil(greatest(2000 - total_hours_ridden, 0) * observed / recent_hours) as by_hours
    from (select *, (max(start_date) over ())::date as today from usage_trips)
    join dim_bike using (bike_id)
    where start_date::date > today - 365
    group by bike_id, total_rentals, total_hours_ridden, first_seen, today
)
select
    * exclude (observed, by_rentals, by_hours),
    least(by_rentals, by_hours)::bigint as days_left,
    if(by_hours < by_rentals, 'hours', 'rentals') as first_limit
from paces
