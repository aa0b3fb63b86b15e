select
    rental_id, start_date, end_station_name,
    coalesce(witnessed, listed) as resolved_end_id,
    if(witnessed is not null, 'history', if(listed is not null, 'snapshot', 'unresolved')) as method
from (
    select
        *,
        (
            select witness.end_station_id from cycle_hire as witness
            where witness.end_station_name = hire.end_station_name
                and witness.end_station_id is not null
                and witness.start_date <= hire.start_date
            order by witness.start_date desc, witness.end_station_id
            limit 1
        ) as witnessed,
        (select min(id) from cycle_stations where name = hire.end_station_name) as listed
    from cycle_hire as hire
    where end_station_id is null and end_station_name is not null
)
