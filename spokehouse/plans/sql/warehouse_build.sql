select * from (
    select 'stg_cycle_hire', 'staging', 'view', count(*) from stg_cycle_hire
    union all
    select 'stg_stations', 'staging', 'view', count(*) from stg_stations
    union all
    select 'dim_date', 'dimensions', 'table', count(*) from dim_date
    union all
    select 'dim_station', 'dimensions', 'table', count(*) from dim_station
    union all
    select 'dim_bike', 'dimensions', 'table', count(*) from dim_bike
    union all
    select 'fact_rentals', 'facts', 'incremental', count(*) from fact_rentals
    union all
    select 'mart_station_demand', 'marts', 'table', count(*) from mart_station_demand
    union all
    select 'mart_monthly_trends', 'marts', 'table', count(*) from mart_monthly_trends
    union all
    select 'mart_nightlife_demand', 'marts', 'table', count(*) from mart_nightlife_demand
    union all
    select 'mart_route_volume', 'marts', 'table', count(*) from mart_route_volume
    union all
    select 'mart_bike_utilisation', 'marts', 'table', count(*) from mart_bike_utilisation
    union all
    select 'mart_maintenance_trips', 'marts', 'table', count(*) from mart_maintenance_trips
) as inventory(model, layer, materialized, row_count)
