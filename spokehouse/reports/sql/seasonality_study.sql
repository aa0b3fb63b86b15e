select
    month_start, season, total_rentals, avg_duration_min, is_disrupted_month, disruption_type,
    duration_anomaly_flag, mom_rental_change_pct,
    if(len(recent) >= 6, list_avg(recent), null) as rolling_mean,
    if(len(recent) >= 6, list_stddev_samp(recent), null) as rolling_std,
    rolling_mean + 3 * rolling_std as upper_3sigma,
    rolling_mean - 3 * rolling_std as lower_3sigma
from (
    select *,
        list(total_rentals) over (order by month_start, season nulls last rows 11 preceding)
            as recent
    from mart_monthly_trends
)
