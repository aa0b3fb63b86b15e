select
    bike_id, total_rentals, total_hours_ridden, avg_rentals_per_day, active_lifespan_days,
    has_workshop_record, exceeds_retirement_threshold, is_high_risk_no_maintenance, model_category,
    case
        when is_high_risk_no_maintenance then 'High Risk'
        when exceeds_retirement_threshold then 'Over Threshold'
        else 'Safe'
    end as risk_tier
from mart_bike_utilisation
