select
    year,
    sum(total_rentals)::bigint as total_rentals,
    round(avg(round(10 * avg_duration_min))) / 10 as avg_duration_min,
    sum(unique_bikes)::bigint as unique_bikes
from mart_monthly_trends
group by year
