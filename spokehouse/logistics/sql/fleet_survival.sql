with lives as (
    select
        active_lifespan_days // 30 * 30 as age,
        last_seen::date + 180 < (max(last_seen) over ())::date as is_withdrawn
    from dim_bike
)
select *, product(1 - withdrawn / at_risk) over (order by age_days) as survival
from (
    select age_days, count(*) as at_risk,
        count(*) filter (is_withdrawn and age = age_days) as withdrawn
    from (select distinct age as age_days from lives)
    join lives on age >= age_days
    group by age_days
)
