select * replace (
    round(1000 * net_outflow / greatest(total_departures + total_arrivals, 1)) / 10 as imbalance_pct
)
from dim_station
