with marked as (
    select day, bool_or(on_holiday_list) as is_holiday, not bool_and(on_holiday_list) as is_event,
        max(event_type) as disruption_type
    from (
        select event_date as day, false as on_holiday_list, event_type from external_events
        union all
        select holiday_date, true, null from uk_bank_holidays
    )
    where day is not null
    group by day
),
counted as (
    select start_date::date as other_day, count(*) as n from cycle_hire group by all
)
select *, 100 * (hires - baseline_hires) / baseline_hires as change_pct
from marked,
lateral (select coalesce(max(n), 0) as hires from counted where other_day = day),
lateral (
    select count(*) as baseline_days, avg(n) as baseline_hires
    from counted
    where abs(other_day - day) in (7, 14, 21, 28)
        and other_day not in (select special.day from marked as special)
)
