select
    rental_id, bike_id, start_station_id, end_station_id,
    strftime(start_date, '%Y%m%d')::bigint as date_id,
    start_date, end_date, start_station_name, end_station_name, duration_sec, duration_min,
    start_station_id = end_station_id as is_round_trip,
    case
        when hour(start_date) < 5 and isodow(start_date) in (5, 6) then 'nightlife'
        when hour(start_date) < 6 then 'night'
        when isodow(start_date) > 5 then if(hour(start_date) between 9 and 18, 'leisure', 'daytime')
        when hour(start_date) < 10 then 'commute_am'
        else if(hour(start_date) between 16 and 19, 'commute_pm', 'daytime')
    end as trip_segment,
    is_anomalous_duration, is_missing_end_id, is_unknown_bike, start_id_was_resolved, bike_model,
    is_weekend, is_uk_bank_holiday, is_disrupted_period, disruption_type, season
from customer_trips
left join dim_date on date = start_date::date
