select demand.*, latitude, longitude, docks_count, is_structural_imbalance
from nightlife_station_demand as demand
left join dim_station using (station_id)
