select place as rank, * exclude (place) from nightlife_station_totals where place <= 15
