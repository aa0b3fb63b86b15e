with active as (
    select distinct bike_id, start_date::date as day, min(day) over (partition by bike_id) as debut
    from cycle_hire
    where bike_id is not null
)
select
    today as day,
    count(distinct bike_id) filter (debut = today) as new_bikes,
    count(distinct bike_id) filter (active.day = today) as bikes_1d,
    count(distinct bike_id) filter (active.day > today - 7) as bikes_7d,
    count(distinct bike_id) as bikes_28d
from (select distinct day as today from active)
join active on active.day between today - 27 and today
group by today
