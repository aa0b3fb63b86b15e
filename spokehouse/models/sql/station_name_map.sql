select start_station_name as station_name, start_station_id as resolved_id
from cycle_hire
where start_station_name is not null and start_station_id is not null
qualify row_number() over (partition by station_name order by start_date, resolved_id) = 1
