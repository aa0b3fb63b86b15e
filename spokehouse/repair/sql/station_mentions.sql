select start_station_id as station_id, start_station_name as station_name from cycle_hire
union all
select end_station_id, end_station_name from cycle_hire
