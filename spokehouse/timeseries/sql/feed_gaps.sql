with recorded as (
    select start_date::date as day, count(*) as hires, row_number() over (order by day) as place
    from cycle_hire
    group by day
)
select
    earlier.day + 1 as first_day,
    later.day - 1 as last_day,
    later.day - earlier.day - 1 as days,
    days * (select avg(hires) from recorded where place - later.place between -7 and 6)
        as expected_hires
from recorded as earlier
join recorded as later on later.place = earlier.place + 1
where days > 0
