select * from (
    select model, rental_id, unnest([
        if(duration_sec is null, 'null_duration', null),
        if(duration_sec < 1, 'invalid_duration', null),
        if(end_date < start_date, 'end_before_start', null),
        if(end_date is null, 'incomplete_trip', null),
        if(end_date is not null and coalesce(end_station_id::varchar, end_station_name) is null,
            'ghost_end', null)
    ]) as violation
    from (
        select 'stg_cycle_hire' as model, * from stg_cycle_hire
        union all by name
        select 'fact_rentals' as model, * from fact_rentals
    )
)
where violation is not null
