select
    * rename (nbEmptyDocks as empty_docks),
    docks_count = 0 as has_capacity_error,
    install_date is null as install_date_unknown,
    removal_date is not null as is_removed,
    not installed as is_not_installed
from cycle_stations
