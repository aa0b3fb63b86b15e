with all_nights as (
    select unnest(generate_series(min(start_date)::date, max(start_date)::date, interval 1 day))
        as night
    from cycle_hire
),
demand as (
    select start_station_id as station_id, start_date::date as night, count(*) as hires
    from cycle_hire
    where station_id is not null and hour(start_date) < 5 and isodow(start_date) in (5, 6)
    group by all
),
series as (
    select station_id, day_of_week, list_sort(list(coalesce(hires, 0))) as counts
    from (select distinct station_id, dayofweek(night) + 1 as day_of_week from demand)
    join all_nights on dayofweek(night) + 1 = day_of_week
    left join demand using (station_id, night)
    group by all
)
select
    station_id, day_of_week,
    len(counts) as nights,
    list_sum(counts)::bigint as departures,
    counts[-1] as peak_demand,
    counts[(95 * nights + 99) // 100] as p95_demand,
    least(p95_demand, docks_count) as bikes_to_place
from series
left join cycle_stations on id = station_id
