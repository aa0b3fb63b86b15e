with daily as (
    select start_station_id as origin, start_date::date as day, count(*) as starts
    from fact_rentals where start_station_id is not null group by all
),
openings as (
    select id as station_id, install_date as opened from cycle_stations
    where latitude + longitude is not null
        and install_date - 91 >= (select min(day) from daily)
        and install_date + 90 <= (select max(day) from daily)
),
nearby as (
    select station_id, id as origin
    from openings
    join station_distances on start_station_id = station_id and end_station_id <> station_id
    join cycle_stations on id = end_station_id
    where km is not null and (install_date > opened - 91 or removal_date < opened + 90) is not true
    qualify row_number() over (partition by station_id order by round(km, 2), id) <= 5
),
scoped as (
    select station_id, starts, day >= opened as is_after,
        case when origin = station_id then 'own'
            when (station_id, origin) in (select (station_id, origin) from nearby) then 'near'
            else 'control' end as scope
    from openings join daily on day between opened - 91 and opened + 90
),
counts as (
    select station_id, opened as install_date,
        (select count(*) from nearby where nearby.station_id = openings.station_id) as neighbours,
        sum(if(scope = 'own' and not is_after, starts, 0))::bigint as own_before,
        sum(if(scope = 'own' and is_after, starts, 0))::bigint as own_after,
        sum(if(scope = 'near' and not is_after, starts, 0))::bigint as neighbour_before,
        sum(if(scope = 'near' and is_after, starts, 0))::bigint as neighbour_after,
        sum(if(scope = 'control' and not is_after, starts, 0))::bigint as control_before,
        sum(if(scope = 'control' and is_after, starts, 0))::bigint as control_after
    from openings left join scoped using (station_id)
    group by openings.station_id, opened
)
select * exclude (base, gain, loss),
    round(10 * gain / base) / 10 as gained,
    round(10 * loss / base) / 10 as taken,
    round(10 * (gain - loss) / base) / 10 as new_hires,
    if(gain > 0, round(1000 * loss / gain) / 10, null) as taken_pct
from (
    select *, nullif(control_before, 0) as base,
        own_after * base - own_before * control_after as gain,
        neighbour_before * control_after - neighbour_after * base as loss
    from counts
)
