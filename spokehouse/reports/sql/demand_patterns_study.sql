select
    hour_of_day,
    if('Weekday' in (select day_type from hourly_demand),
        max(total_departures) filter (day_type = 'Weekday'), 0) as weekday_departures,
    if('Weekend' in (select day_type from hourly_demand),
        max(total_departures) filter (day_type = 'Weekend'), 0) as weekend_departures
from hourly_demand
group by hour_of_day
