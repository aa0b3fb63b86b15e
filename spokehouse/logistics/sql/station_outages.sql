with believed as (
    select station_id, reported_at,
        case when bikes_count + empty_docks = 0 then 'out_of_service'
            when bikes_count = 0 then 'empty' when empty_docks = 0 then 'full' end as state
    from dock_readings
    where station_id is not null and bikes_count >= 0 and empty_docks >= 0
    qualify row_number() over (partition by station_id, reported_at order by reading_id desc) = 1
),
held as (
    select *,
        least(lead(reported_at) over log, reported_at + interval 6 hour) as held_until,
        (lag(state) over log = state and lag(reported_at) over log + interval 6 hour >= reported_at)
            is not true as is_new
    from believed
    window log as (partition by station_id order by reported_at)
),
periods as (
    select station_id, min(reported_at) as outage_start, max(held_until) as outage_end, state,
        count(*) as readings
    from (
        select *, count_if(is_new) over (partition by station_id order by reported_at) as run
        from held
    )
    where state is not null
    group by station_id, run, state
),
shifted as (
    select id, moved_at + to_days(7 * weeks::int) as echo, unaffected_by
    from (
        select start_station_id as id, start_date as moved_at, 'full' as unaffected_by
        from cycle_hire
        union all
        select end_station_id, end_date, 'empty' from cycle_hire
    ), range(1, 5) as back(weeks)
)
select periods.*, count(id) / 4 as turned_away
from periods
left join shifted
    on id = station_id and echo >= outage_start and echo < outage_end and unaffected_by <> state
group by all
