with compared as (
    select
        kpis.month_start, year(kpis.month_start) as year, month(kpis.month_start) as month,
        kpis.* exclude (month_start, is_disrupted_month, disruption_type),
        active.* exclude (month_start, season),
        is_disrupted_month, disruption_type,
        lag(total_rentals) over series as prev_month_rentals,
        lag(avg_duration_min) over series as prev_month_avg_min
    from monthly_kpis as kpis
    join monthly_active_counts as active
        on kpis.month_start = active.month_start and kpis.season is not distinct from active.season
    window series as (order by kpis.month_start, kpis.season nulls last)
)
select
    * exclude (base, gain),
    round(1000 * (total_rentals - prev_month_rentals) / prev_month_rentals) / 10
        as mom_rental_change_pct,
    round(1000 * gain / base) / 10 as mom_duration_change_pct,
    100 * abs(gain) > 15 * base as duration_anomaly_flag
from (
    select *, nullif(round(10 * prev_month_avg_min), 0) as base,
        round(10 * avg_duration_min) - base as gain
    from compared
)
