select
    station_id, station_name, latitude, longitude, total_departures, total_arrivals, net_outflow,
    imbalance_pct, flow_role, docks_count
from station_figures
where latitude + longitude is not null
