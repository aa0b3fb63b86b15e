-- Filling start ids changes no count, so the totals follow from the hires and the calendar alone.
with kept as (
    select moment, date_trunc('month', start_date)::date as month_start, duration
    from (
        select 'before' as moment, * from cycle_hire
        union all by name
        select 'after' as moment, * from hire_upsert
    )
    left join dim_date on date = start_date::date
    where not contains(lower(end_station_name), 'workshop')
        and coalesce(duration > 0, end_date is not null)
        and (end_date < start_date) is not true
),
reloaded as (
    select 'touched' as moment, date_trunc('month', start_date)::date as month_start
    from (select * from cycle_hire union all by name select * from hire_updates)
    where rental_id in (select rental_id from hire_updates)
)
select
    month_start,
    bool_or(moment = 'touched') as touched,
    count(*) filter (moment = 'before') as rows_before,
    count(*) filter (moment = 'after') as rows_after,
    coalesce(sum(duration) filter (moment = 'before'), 0)::bigint as seconds_before,
    coalesce(sum(duration) filter (moment = 'after'), 0)::bigint as seconds_after
from (select * from kept union all by name select * from reloaded)
group by month_start
