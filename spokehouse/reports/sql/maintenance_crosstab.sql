select
    workshop_name,
    count(*) filter (maintenance_duration_bucket = 'same_day') as same_day,
    count(*) filter (maintenance_duration_bucket = 'short_term_1d+') as short_term,
    count(*) filter (maintenance_duration_bucket = 'medium_term_7d+') as medium_term,
    count(*) filter (maintenance_duration_bucket = 'long_term_30d+') as long_term
from mart_maintenance_trips
group by workshop_name
