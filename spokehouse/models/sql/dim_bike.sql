select
    bike_id,
    coalesce(bike_model, 'Unknown') as bike_model,
    coalesce(map {'PBSC_EBIKE': 'E-Bike', 'CLASSIC': 'Classic'}[bike_model], 'Unknown')
        as model_category,
    * exclude (bike_id, bike_model),
    if(total_rentals > 5000, true, total_hours_ridden > 2000) as exceeds_retirement_threshold,
    (20 * total_rentals + active_lifespan_days) // nullif(2 * active_lifespan_days, 0) / 10
        as avg_rentals_per_day
from bike_lifetime_stats
