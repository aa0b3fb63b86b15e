select
    count(*) as total_bikes,
    count(*) filter (risk_tier <> 'Safe') as over_threshold_bikes,
    count(*) filter (risk_tier = 'High Risk') as high_risk_bikes
from bike_risk_feed
