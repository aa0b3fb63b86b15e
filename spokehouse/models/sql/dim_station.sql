select
    id as station_id, name as station_name, latitude, longitude, docks_count, bikes_count,
    empty_docks, installed, temporary, terminal_name, install_date, removal_date,
    has_capacity_error, install_date_unknown, is_removed, is_not_installed,
    total_departures, total_arrivals,
    total_departures - total_arrivals as net_outflow,
    100 * net_outflow / greatest(total_departures + total_arrivals, 1) as imbalance_pct,
    10 * abs(net_outflow) > total_departures + total_arrivals as is_structural_imbalance,
    case sign(net_outflow) when 1 then 'source' when -1 then 'sink' else 'balanced' end as flow_role
from (
    select
        *,
        (select count(*) from one_way_hires where start_station_id = id) as total_departures,
        (select count(*) from one_way_hires where end_station_id = id) as total_arrivals
    from stg_stations
)
