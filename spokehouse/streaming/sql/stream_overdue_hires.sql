select *, if(end_date is null, 'still_out', 'returned_late') as status
from (
    select rental_id, min(bike_id) as bike_id, min(start_date) as start_date,
        max(end_date) as end_date
    from cycle_hire
    group by rental_id
)
where coalesce(end_date, (select max(start_date) from cycle_hire))
    > start_date + interval 86400 second
