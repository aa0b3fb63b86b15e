select
    station_id,
    coalesce(start_station_name, end_station_name) as station_name,
    hour_of_day,
    is_weekend,
    if(is_weekend, 'Weekend', 'Weekday') as day_type,
    coalesce(starts, 0) as departures,
    coalesce(ends, 0) as arrivals,
    departures - arrivals as net_flow,
    100 * net_flow / (departures + arrivals) as hourly_imbalance_pct
from (
    select start_station_id as station_id, start_station_name, hour(start_date) as hour_of_day,
        is_weekend, count(*) as starts
    from ordinary_one_way_rentals group by all
)
full join (
    select end_station_id as station_id, end_station_name, hour(start_date) as hour_of_day,
        is_weekend, count(*) as ends
    from ordinary_one_way_rentals group by all
) using (station_id, hour_of_day, is_weekend)
