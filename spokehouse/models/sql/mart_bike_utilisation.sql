select
    used.*,
    serviced.bike_id is not null as has_workshop_record,
    bike_model, model_category, exceeds_retirement_threshold,
    (20 * used.total_rentals + used.active_lifespan_days)
        // nullif(2 * used.active_lifespan_days, 0) / 10 as avg_rentals_per_day,
    if(has_workshop_record, false, exceeds_retirement_threshold) as is_high_risk_no_maintenance
from bike_usage as used
join dim_bike using (bike_id)
left join serviced_bikes as serviced using (bike_id)
