select
    request,
    row_number() over (partition by request order by sort_key nulls last, bike_id) as position,
    bike_id, total_rentals,
    coalesce(total_hours_ridden, 0) as total_hours_ridden,
    coalesce(avg_rentals_per_day, 0) as avg_rentals_per_day,
    active_lifespan_days, has_workshop_record, risk_tier
from (
    select 'default' as request, -total_rentals as sort_key, * from bike_risk_feed
    union all
    select 'high_risk', -total_hours_ridden, * from bike_risk_feed where risk_tier = 'High Risk'
    union all
    select 'search', avg_rentals_per_day, * from bike_risk_feed where bike_id::varchar like '%2%'
)
qualify position <= 50
