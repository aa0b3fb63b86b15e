select flow.*, is_structural_imbalance, flow_role, latitude, longitude, docks_count
from hourly_net_flow as flow
left join dim_station using (station_id)
where docks_count is distinct from 0
