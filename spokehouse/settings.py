"""Warehouse build settings and defaults."""

from dataclasses import dataclass
from datetime import date

# Default number of rows in top-k rankings.
DEFAULT_TOP_K = 15

# The last complete year of data. Models are trained on earlier years and evaluated on this one.
HOLDOUT_YEAR = 2022


@dataclass(frozen=True)
class Settings:
    """Parameters for a warehouse build.

    Attributes:
        calendar_start: First day of the calendar dimension.
        calendar_end: Last day of the calendar dimension. Hires outside the range are kept,
            without calendar attributes.
        duration_cap_sec: Duration above which a customer hire is flagged as anomalous.
        retirement_rentals: Rental count above which a bike is due for retirement.
        retirement_hours: Hours ridden above which a bike is due for retirement.
    """

    calendar_start: date = date(2015, 1, 1)
    calendar_end: date = date(2023, 1, 15)
    duration_cap_sec: int = 86_400
    retirement_rentals: int = 5_000
    retirement_hours: int = 2_000

    def __post_init__(self) -> None:
        if self.calendar_end < self.calendar_start:
            raise ValueError("calendar_end lies before calendar_start")
        for field_name in (
            "duration_cap_sec",
            "retirement_rentals",
            "retirement_hours",
        ):
            if getattr(self, field_name) < 0:
                raise ValueError(f"{field_name} must not be negative")


DEFAULTS = Settings()
