select
    rental_id, bike_id, start_date, end_date, start_station_name, end_station_name, duration_sec,
    sign(duration_sec) * ((abs(duration_sec) + 180) // 360) / 10 as duration_hours,
    sign(duration_sec) * ((abs(duration_sec) + 4320) // 8640) / 10 as duration_days,
    case
        when contains(lower(end_station_name), 'clapham') then 'Clapham Workshop'
        when contains(lower(end_station_name), 'penton') then 'Penton Workshop'
        when contains(lower(end_station_name), 'electrical') then 'Electrical Workshop'
        else 'Other Workshop'
    end as workshop_name,
    (
        select coalesce(arg_max(bucket, more_than_days), 'same_day')
        from (values ('short_term_1d+', 1), ('medium_term_7d+', 7), ('long_term_30d+', 30))
            as stays(bucket, more_than_days)
        where duration_sec > more_than_days * 86400
    ) as maintenance_duration_bucket
from flag_trips
where is_maintenance_trip
