with spans as (
    select bike_id, rental_id, min(start_date) as began, max(end_date) as ended
    from cycle_hire
    where end_date > start_date
    group by all
)
select
    bike_id, a.rental_id as rental_id_a, b.rental_id as rental_id_b,
    greatest(a.began, b.began) as overlap_start,
    least(a.ended, b.ended) as overlap_end
from spans as a
join spans as b using (bike_id)
where a.rental_id < b.rental_id and overlap_start < overlap_end
