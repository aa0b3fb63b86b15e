select start_station_id, end_station_id, count(*) as rides, quantile_disc(duration, 0.5) as seconds
from one_way_hires
where duration between 1 and 86400
group by all
