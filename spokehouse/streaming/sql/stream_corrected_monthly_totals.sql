select
    date_trunc('month', start_date)::date as month_start,
    start_station_id,
    count(*) as hires,
    count(update_id) as updated_hires,
    count(*) - count(end_date) as open_hires,
    coalesce(sum(duration), 0)::bigint as total_sec
from hire_upsert
group by all
