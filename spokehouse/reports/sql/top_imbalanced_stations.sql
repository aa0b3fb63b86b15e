select * exclude (redistribution_action) from station_flow_study where priority <= 15
