with openings as (
    select bike_id, start_date as opened_at from flag_trips where is_maintenance_trip
    union
    select bike_id, null from cycle_hire
),
intervals as (
    select bike_id, row_number() over visits - 1 as interval_no, opened_at,
        lead(opened_at) over visits as closed_at
    from openings
    where bike_id is not null
    window visits as (partition by bike_id order by opened_at nulls first)
)
select intervals.*, count(duration_sec) as rides,
    coalesce(sum(duration_sec), 0)::bigint as ridden_sec
from intervals
left join flag_trips as ride
    on ride.bike_id = intervals.bike_id
    and duration_sec > 0
    and is_maintenance_trip is not true
    and (start_date >= opened_at) is not false
    and (start_date < closed_at) is not false
group by all
