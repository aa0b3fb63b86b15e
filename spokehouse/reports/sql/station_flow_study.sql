select
    row_number() over (order by abs(net_outflow) desc, station_id) as priority,
    station_id, station_name, total_departures, total_arrivals, net_outflow, imbalance_pct,
    flow_role, docks_count,
    if(net_outflow > 0, 'Restock daily (bikes leave)', 'Empty daily (bikes pile up)')
        as redistribution_action
from station_figures
where is_structural_imbalance and docks_count <> 0
