select
    row_number() over (order by total_rentals desc, bike_id) as rank,
    * exclude (exceeds_retirement_threshold, model_category, risk_tier)
from bike_risk_feed
qualify rank <= 15
