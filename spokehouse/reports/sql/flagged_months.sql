select 'disrupted' as flag, month_start, season, total_rentals, avg_duration_min,
    if(disruption_type <> '', disruption_type, 'Disruption') as label
from mart_monthly_trends where is_disrupted_month
union all
select 'duration_anomaly', month_start, season, total_rentals, avg_duration_min, null
from mart_monthly_trends where duration_anomaly_flag
