select
    date_trunc('month', start_date)::date as month_start,
    count(*) filter (stage = 'raw') as raw_rows,
    count(distinct rental_id) as distinct_rentals,
    count(*) filter (stage = 'raw' and start_id_was_resolved) as resolved_start_ids,
    count(*) filter (stage = 'raw' and start_station_id is null) as unresolved_start_ids,
    raw_rows - count(*) filter (stage = 'kept') as rejected_rows,
    count(*) filter (stage = 'fact') - count(*) filter (stage = 'kept') as calendar_extra_rows,
    count(*) filter (stage = 'fact') as fact_rows,
    count(*) filter (stage = 'fact' and season is null) as outside_calendar_rows
from (
    select 'raw' as stage, * from stg_cycle_hire
    union all by name select 'kept' as stage, * from customer_trips
    union all by name select 'fact' as stage, * from fact_rentals
)
group by month_start
