select
    row_number() over (order by month_start, season nulls last) as position,
    strftime(month_start, '%Y-%m') as month,
    total_rentals, avg_duration_min, is_disrupted_month, disruption_type, duration_anomaly_flag,
    mom_rental_change_pct
from mart_monthly_trends
