select
    row_number() over (order by place) as rank,
    * exclude (place),
    8 + 18 * total_nightlife_departures / max(total_nightlife_departures) over () as radius
from nightlife_station_totals
where latitude is not null
qualify rank <= 15
