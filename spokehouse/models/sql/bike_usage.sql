select
    bike_id,
    count(*) as total_rentals,
    (sum((duration_min * 100)::hugeint) + 300) // 600 / 10 as total_hours_ridden,
    sum((duration_min * 100)::hugeint + 5) // (10 * count(duration_min)) / 10 as avg_trip_min,
    min(start_date) as first_rental,
    max(start_date) as last_rental,
    last_rental::date - first_rental::date as active_lifespan_days,
    count(*) filter (is_anomalous_duration) as anomalous_rentals
from fact_rentals
where bike_id is not null
group by bike_id
