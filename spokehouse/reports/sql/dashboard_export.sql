with records as (
    select 'demand' as feed,
        [hour_of_day, length(day_type), total_departures]::double[] as amounts
    from hourly_demand
    union all
    select 'stations', [
        length(station_name), latitude, longitude, total_departures, total_arrivals, net_outflow,
        imbalance_pct, length(flow_role), docks_count
    ] from station_feed
    union all
    select 'monthly', [
        length(month), total_rentals, avg_duration_min, is_disrupted_month::int,
        length(disruption_type), duration_anomaly_flag::int, mom_rental_change_pct
    ] from monthly_feed
    union all
    select 'nightlife_dow', [length(day_name), dow_num, midnight_rentals] from midnight_by_weekday
    union all
    select 'nightlife_stations', [
        length(station_name), latitude, longitude, total_nightlife_departures, avg_duration_min
    ] from nightlife_hotspots
    union all
    select 'bikes', [
        bike_id, total_rentals, total_hours_ridden, avg_rentals_per_day, active_lifespan_days,
        has_workshop_record::int, exceeds_retirement_threshold::int,
        is_high_risk_no_maintenance::int, length(model_category)
    ] from bike_risk_feed
),
layouts(feed, names) as (values
    ('demand', ['hour_of_day', 'day_type', 'total_departures']),
    ('stations', [
        'station_name', 'latitude', 'longitude', 'total_departures', 'total_arrivals',
        'net_outflow', 'imbalance_pct', 'flow_role', 'docks_count'
    ]),
    ('monthly', [
        'month', 'total_rentals', 'avg_duration_min', 'is_disrupted_month', 'disruption_type',
        'duration_anomaly_flag', 'mom_rental_change_pct'
    ]),
    ('nightlife_dow', ['day_name', 'dow_num', 'midnight_rentals']),
    ('nightlife_stations', [
        'station_name', 'latitude', 'longitude', 'total_nightlife_departures', 'avg_duration_min'
    ]),
    ('bikes', [
        'bike_id', 'total_rentals', 'total_hours_ridden', 'avg_rentals_per_day',
        'active_lifespan_days', 'has_workshop_record', 'exceeds_retirement_threshold',
        'is_high_risk_no_maintenance', 'model_category'
    ])
)
select
    feed, field,
    count(amounts) as records,
    count(amounts) - count(amounts[place]) as "nulls",
    coalesce(sum(amounts[place]), 0) as total
from (select feed, unnest(names) as field, generate_subscripts(names, 1) as place from layouts)
left join records using (feed)
group by all
