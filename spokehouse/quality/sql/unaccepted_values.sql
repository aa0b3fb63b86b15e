select *, count(*) as row_count
from (
    select 'dim_date' as model, 'season' as column_name, season as bad_value from dim_date
    where season not in ('Winter', 'Spring', 'Summer', 'Autumn')
    union all
    select 'dim_date', 'disruption_type', disruption_type from dim_date
    where disruption_type
        not in ('lockdown', 'lockdown_ease', 'royal_event', 'bank_holiday', 'strike')
    union all
    select 'dim_station', 'flow_role', flow_role from dim_station
    where flow_role not in ('source', 'sink', 'balanced')
    union all
    select 'dim_bike', 'model_category', model_category from dim_bike
    where model_category not in ('E-Bike', 'Classic', 'Unknown')
    union all
    select 'fact_rentals', 'trip_segment', trip_segment from fact_rentals
    where trip_segment
        not in ('commute_am', 'commute_pm', 'leisure', 'nightlife', 'night', 'daytime')
)
group by all
