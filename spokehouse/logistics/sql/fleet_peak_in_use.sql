with spans as (
    select distinct rental_id, start_date, end_date, start_date::date as day from cycle_hire
    where end_date > start_date and end_date <= start_date + interval 86400 second
),
levels as (
    select day, instant, count(*) as open
    from (select distinct day, unnest([start_date, day::timestamptz]) as instant from spans)
    join (select start_date, end_date, unnest([day, day + 1]) as day from spans) using (day)
    where start_date <= instant and instant < end_date
    group by all
)
select day, hires, max(open) as peak_open, first(instant order by open desc, instant) as peak_at
from (select day, count(*) as hires from spans group by day)
join levels using (day)
group by all
