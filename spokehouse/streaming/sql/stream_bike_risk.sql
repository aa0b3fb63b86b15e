select
    bike_id,
    count(duration_sec) as rides,
    coalesce(sum(duration_sec), 0)::bigint as ridden_sec,
    last_seen,
    has_workshop_record,
    if(rides > 5000 or ridden_sec > 7200000,
        if(has_workshop_record, 'Over Threshold', 'High Risk'), 'Safe') as risk_tier
from (
    select bike_id, max(start_date) as last_seen,
        bool_or(is_maintenance_trip is true) as has_workshop_record
    from flag_trips
    where bike_id is not null
    group by bike_id
)
left join (
    select distinct bike_id, rental_id, duration_sec from flag_trips
    where duration_sec > 0 and is_maintenance_trip is not true
) using (bike_id)
group by bike_id, last_seen, has_workshop_record
