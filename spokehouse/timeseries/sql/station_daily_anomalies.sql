with counted as (
    select start_station_id as station_id, start_date::date as day, count(*) as hires
    from cycle_hire
    where station_id is not null
    group by all
),
series as (
    select station_id, day, coalesce(hires, 0) as departures,
        list(departures) over (
            partition by station_id, dayofweek(day) order by day
            rows between 12 preceding and 1 preceding
        ) as baseline
    from (
        select station_id, unnest(generate_series(min(day), max(day), interval 1 day))::date as day
        from counted group by station_id
    )
    left join counted using (station_id, day)
),
scaled as (
    select *, len(baseline) as n, list_sum(baseline) as total, n * departures - total as excess
    from series
)
select
    station_id, day, departures,
    total / n as baseline_mean,
    list_stddev_samp(baseline) as baseline_std,
    if(excess > 0, 'high', 'low') as direction
from scaled
where n >= 6
    and abs(excess) > 2 * n
    and excess * excess * (n - 1)
        > 9 * list_sum([(n * x - total) * (n * x - total) for x in baseline])
