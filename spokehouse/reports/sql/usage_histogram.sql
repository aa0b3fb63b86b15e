with readings as (
    select 'total_rentals' as measure, 10 * total_rentals as tenths from mart_bike_utilisation
    union all
    select 'total_hours_ridden', (10 * total_hours_ridden)::bigint from mart_bike_utilisation
),
bins as (
    select
        measure,
        unnest(range(1, 81)) as bin,
        min(tenths) - if(min(tenths) = max(tenths), 5, 0) as low,
        if(min(tenths) = max(tenths), 10, max(tenths) - min(tenths)) as width
    from readings
    where tenths is not null
    group by measure
)
select
    measure, bin,
    (low + width * (bin - 1) / 80) / 10 as bin_low,
    (low + width * bin / 80) / 10 as bin_high,
    (
        select count(*) from readings
        where readings.measure = bins.measure
            and 80 * (tenths - low) >= width * (bin - 1)
            and (80 * (tenths - low) < width * bin or bin = 80)
    ) as bikes
from bins
