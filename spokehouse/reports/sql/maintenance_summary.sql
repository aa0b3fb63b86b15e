select
    workshop_name, maintenance_duration_bucket,
    count(*) as trips,
    round(avg(round(10 * duration_hours))) / 10 as avg_hours,
    max(duration_days) as max_days,
    row_number() over (partition by workshop_name order by trips desc, maintenance_duration_bucket)
        as rank
from mart_maintenance_trips
group by workshop_name, maintenance_duration_bucket
