select station_name, hour_of_day, day_type, sum(net_flow)::bigint as net_flow
from mart_station_demand
where station_name in (
    select station_name from station_flow_study
    qualify priority = min(priority) over (partition by flow_role)
)
group by all
