with cells as (
    select 'cycle_hire' as source, *
    from (select columns(*)::varchar from cycle_hire)
    unpivot include nulls (value for column_name in (columns(*)))
    union all
    select 'cycle_stations', *
    from (select columns(*)::varchar from cycle_stations)
    unpivot include nulls (value for column_name in (columns(*)))
    union all
    select 'uk_bank_holidays', 'holiday_date', holiday_date::varchar from uk_bank_holidays
    union all
    select 'external_events', *
    from (select columns(*)::varchar from external_events)
    unpivot include nulls (value for column_name in (columns(*)))
),
listed as (
    select 'cycle_hire' as source, column_name from (describe cycle_hire)
    union all select 'cycle_stations', column_name from (describe cycle_stations)
    union all select 'uk_bank_holidays', column_name from (describe uk_bank_holidays)
    union all select 'external_events', column_name from (describe external_events)
)
select
    source, column_name,
    count(cells.source) as row_count,
    row_count - count(value) as null_count,
    count(distinct value) as distinct_count,
    count(*) filter (value = '') as empty_count
from listed
left join cells using (source, column_name)
group by source, column_name
