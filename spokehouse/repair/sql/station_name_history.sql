with named as (
    select start_station_id as station_id, start_station_name as station_name,
        date_trunc('month', start_date)::date as month
    from cycle_hire
    where station_id is not null and station_name is not null
),
favourites as (
    select station_id, station_name, month from named
    group by station_id, station_name, month
    qualify row_number() over (
        partition by station_id, month order by count(*) desc, station_name
    ) = 1
),
periods as (
    select station_id, station_name, month as valid_from,
        lead(month) over (partition by station_id order by month) as valid_to
    from (
        select * from favourites
        qualify station_name is distinct from
            lag(station_name) over (partition by station_id order by month)
    )
)
select periods.*, count(*) as hires
from periods
join named using (station_id)
where month >= valid_from and (month < valid_to or valid_to is null)
group by all
