select
    a.id as start_station_id,
    b.id as end_station_id,
    111.045 * degrees(2 * asin(sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) as km
from cycle_stations as a, cycle_stations as b
