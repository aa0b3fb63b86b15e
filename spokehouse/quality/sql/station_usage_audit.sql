select
    coalesce(used_id, id) as station_id,
    count(day) as uses,
    min(day) as first_use,
    max(day) as last_use,
    count(*) filter (day < install_date) as uses_before_install,
    count(*) filter (day > removal_date) as uses_after_removal,
    case
        when count(id) = 0 then 'unknown_station'
        when uses = 0 then 'unused'
        when uses_before_install > 0 or uses_after_removal > 0 then 'used_while_closed'
        else 'ok'
    end as status
from (
    select unnest([start_station_id, end_station_id]) as used_id, start_date::date as day
    from cycle_hire
)
full join cycle_stations on id = used_id
where station_id is not null
group by station_id
