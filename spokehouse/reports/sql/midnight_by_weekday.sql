select
    dayname(start_date) as day_name,
    dayofweek(start_date) + 1 as dow_num,
    count(*) filter (hour(start_date) = 0) as midnight_rentals,
    count(*) filter (hour(start_date) = 2) as twoam_rentals,
    sum((at_night * 100)::hugeint + 5) // (10 * count(at_night)) / 10 as avg_nighttime_min
from (select start_date, if(hour(start_date) < 5, duration_min, null) as at_night from fact_rentals)
group by all
