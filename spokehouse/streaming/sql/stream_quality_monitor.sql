select
    date_trunc('day', start_date) - to_days(age::int) as window_start,
    count(*) as hires,
    count(*) - count(start_station_id) as null_start_ids,
    count(*) - count(end_station_id) as null_end_ids,
    count(*) - count(bike_id) as null_bike_ids,
    count(*) filter (is_incomplete_trip) as incomplete_trips,
    count(*) filter (is_invalid_duration) as invalid_durations,
    20 * greatest(null_start_ids, null_end_ids, null_bike_ids) > hires as alert
from (select *, unnest(range(7)) as age from flag_trips)
group by window_start
