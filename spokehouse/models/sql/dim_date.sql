select
    year(date) * 10000 + month(date) * 100 + day(date) as date_id,
    date,
    year(date) as year,
    month(date) as month,
    monthname(date) as month_name,
    left(month_name, 3) as month_abbr,
    day(date) as day_of_month,
    dayofweek(date) + 1 as day_of_week_num,
    dayname(date) as day_of_week_name,
    left(day_of_week_name, 3) as day_of_week_abbr,
    isodow(date) >= 6 as is_weekend,
    ['Winter', 'Spring', 'Summer', 'Autumn'][month(date) % 12 // 3 + 1] as season,
    quarter(date) as quarter,
    format('Q{} {}', quarter(date), year(date)) as quarter_label,
    holiday_date is not null as is_uk_bank_holiday,
    event_date is not null as is_disrupted_period,
    event_name as disruption_name,
    event_type as disruption_type,
    expected_impact as disruption_impact,
    day_of_week_name in ('Friday', 'Saturday') as is_nightlife_day
from (
    select day::date as date
    from generate_series(date '2015-01-01', date '2023-01-15', interval 1 day) as days(day)
)
left join uk_bank_holidays on holiday_date = date
left join external_events on event_date = date
