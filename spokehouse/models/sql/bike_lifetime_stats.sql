-- Means and totals are rounded by whole-number division, which is exact at halves.
select
    bike_id,
    max(bike_model) as bike_model,
    count(*) as total_rentals,
    (sum(duration_sec) + 180) // 360 / 10 as total_hours_ridden,
    sum((duration_min * 100)::hugeint + 5) // (10 * count(duration_min)) / 10 as avg_trip_min,
    min(start_date) as first_seen,
    max(start_date) as last_seen,
    last_seen::date - first_seen::date as active_lifespan_days,
    count(*) filter (is_anomalous_duration) as anomalous_trip_count
from usage_trips
group by bike_id
