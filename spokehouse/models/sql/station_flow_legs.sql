select start_station_id as station_id, start_date as moved_at, 1 as departures, 0 as arrivals
from one_way_hires
union all
select end_station_id, end_date, 0, 1 from one_way_hires
