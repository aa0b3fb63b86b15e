select
    date_trunc('month', start_date) as month_start,
    season,
    count(*) as total_rentals,
    count(*) filter (trip_segment = 'commute_am') as commute_am_rentals,
    count(*) filter (trip_segment = 'commute_pm') as commute_pm_rentals,
    count(*) filter (trip_segment = 'leisure') as leisure_rentals,
    count(*) filter (trip_segment = 'nightlife') as nightlife_rentals,
    count(*) filter (trip_segment = 'night') as night_rentals,
    count(*) filter (trip_segment = 'daytime') as daytime_rentals,
    count(*) filter (is_round_trip) as round_trips,
    count(*) filter (is_anomalous_duration) as anomalous_trips,
    sum((duration_min * 100)::hugeint + 5) // (10 * count(duration_min)) / 10 as avg_duration_min,
    (quantile_disc(duration_sec, 0.5) + 3) // 6 / 10 as median_duration_min,
    bool_or(is_disrupted_period) as is_disrupted_month,
    max(disruption_type) as disruption_type
from fact_rentals
group by all
