"""Builders for small test feeds. All stations, names and events are synthetic."""

import random
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse.sources.schemas import FEED_SCHEMAS

MONDAY_MORNING = "2022-06-06 08:00"
STATION_NAMES = {1: "Alpha", 2: "Beta", 3: "Gamma"}
NO_END = dict(duration=None, end_date=None, end_station_id=None, end_station_name=None)

# Transforms that break a hire file's schema, each paired with the reader's expected error message.
SCHEMA_MISMATCH_CASES = {
    "missing": (
        lambda table: table.drop_columns("end_station_name"),
        "end_station_name is missing",
    ),
    "retyped": (
        lambda table: table.set_column(
            1, "duration", table["duration"].cast(pa.int32())
        ),
        "duration is int, not bigint",
    ),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def hire(
    rental_id: int,
    start: str | datetime = MONDAY_MORNING,
    route: tuple = (1, 2),
    **changes,
) -> dict:
    """Build a valid ten-minute hire of bike 10, with field overrides from ``changes``."""
    start = parse_utc(start) if isinstance(start, str) else start
    duration = changes.get("duration", 600)
    return {
        "rental_id": rental_id,
        "duration": duration,
        "bike_id": 10,
        "start_date": start,
        "end_date": start + timedelta(seconds=min(duration or 600, 10**8)),
        "start_station_id": route[0],
        "start_station_name": STATION_NAMES.get(route[0], f"Station {route[0]}"),
        "end_station_id": route[1],
        "end_station_name": STATION_NAMES.get(route[1], f"Station {route[1]}"),
    } | changes


def update(update_id: int, received_at: str, record: dict) -> dict:
    """Wrap a hire record as a row of the update feed."""
    return {"update_id": update_id, "received_at": parse_utc(received_at)} | record


def make_station(station_id: int, **changes) -> dict:
    """Build an open station with 20 docks, with field overrides from ``changes``."""
    return {
        "id": station_id,
        "name": STATION_NAMES.get(station_id, f"Station {station_id}"),
        "installed": True,
        "latitude": 50 + station_id / 100,
        "longitude": 0.0,
        "docks_count": 20,
    } | changes


def make_dock_reading(
    reading_id: int,
    reported_at: str | datetime,
    bikes_count: int | None,
    empty_docks: int | None,
    site=1,
) -> dict:
    """Build a dock occupancy reading for the station with id ``site``."""
    return {
        "reading_id": reading_id,
        "station_id": site,
        "reported_at": (
            parse_utc(reported_at) if isinstance(reported_at, str) else reported_at
        ),
        "bikes_count": bikes_count,
        "empty_docks": empty_docks,
    }


def make_event(
    day: str | None, event_type: str | None, name: str | None = "Some event"
) -> dict:
    """Build a disruption event record."""
    return {
        "event_date": day and date.fromisoformat(day),
        "event_type": event_type,
        "event_name": name,
    }


def make_feed_df(
    spark: SparkSession, rows: Sequence[dict], feed: str = "cycle_hire"
) -> DataFrame:
    """Create a DataFrame with the feed's schema, filling missing columns with nulls."""
    return spark.createDataFrame(_build_arrow_table(feed, rows), FEED_SCHEMAS[feed])


def write_feed_file(
    source_dir: Path, feed: str, rows: Sequence[dict], transform: Callable | None = None
) -> None:
    """Append a Parquet file to a feed, first applying the optional ``transform`` to its table."""
    table = (
        transform(_build_arrow_table(feed, rows))
        if transform
        else _build_arrow_table(feed, rows)
    )
    feed_dir = source_dir / f"{feed}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet")


def write_feeds(source_dir: Path, **feeds: Sequence[dict]) -> str:
    """Write all feeds, empty where no rows are given, and return the source directory."""
    for feed in FEED_SCHEMAS:
        write_feed_file(source_dir, feed, feeds.get(feed, ()))
    return str(source_dir)


def generate_dirty_feeds(seed: int = 7, size: int = 2_500) -> dict[str, list[dict]]:
    """Generate feeds with frequent ties, duplicates, nulls and inconsistent values."""
    rng = random.Random(seed)
    hires = [_make_dirty_hire(rng, size) for _ in range(size)]
    hires += rng.choices(hires, k=size // 10) + [hire(5, "2022-06-03 01:00")] * (
        size // 4
    )
    rng.shuffle(hires)
    updates = [
        update(
            update_id,
            f"2023-02-0{rng.randint(1, 3)}",
            _make_dirty_hire(rng, size // 10),
        )
        for update_id in range(size // 10)
    ]
    stations = [
        _inject_nulls(rng, _make_dirty_station(rng, station_id), keep={"id"})
        for station_id in range(1, 27)
    ]
    holidays = [
        date(2022, 6, 3),
        date(2022, 6, 3),
        date(2021, 12, 25),
        date(2030, 1, 1),
        None,
    ]
    counts = [0, 0, 0, 0, 0, 3, 7, -1, None]
    readings = [
        make_dock_reading(
            reading_id,
            parse_utc("2022-06-21") + timedelta(minutes=50 * rng.randrange(600)),
            *rng.choices(counts, k=2),
            site=rng.choice([1, 1, 1, 2, 3, 99, None]),
        )
        for reading_id in range(size)
    ]
    return {
        "cycle_hire": hires,
        "dock_readings": readings + readings[:50],
        "hire_updates": updates + updates[:20],
        "cycle_stations": stations,
        "uk_bank_holidays": [{"holiday_date": day} for day in holidays],
        "external_events": [
            make_event("2022-06-03", "royal_event", 'The "grand"\nfête'),
            make_event("2022-06-03", "strike"),
            make_event("2022-07-02", ""),
            make_event("2021-12-20", None, None),
            make_event("2022-01-05", "Strike "),
            make_event("2014-01-01", "storm"),
            make_event(None, "strike"),
        ],
    }


def _make_dirty_hire(rng: random.Random, num_ids: int) -> dict:
    first_day = rng.choice(
        ["2014-12-25", "2021-12-10", "2022-05-20", "2022-06-20", "2023-01-05"]
    )
    start = parse_utc(first_day) + timedelta(
        days=rng.randrange(30) if rng.random() < 0.7 else 14,
        hours=rng.choice([0, 0, 2, 4, 5, 6, 9, 10, 16, 18, 19, 23]),
        minutes=rng.choice([0, 50]),
    )
    edge_durations = [
        -540,
        0,
        1,
        3,
        9,
        180,
        600,
        600,
        600,
        86_400,
        86_401,
        7 * 86_400,
        31 * 86_400,
    ]
    duration = (
        rng.choice(edge_durations) if rng.random() < 0.5 else rng.randint(60, 4_000)
    )
    route = [min(rng.randint(1, 30), rng.randint(1, 30)) for _ in range(2)]
    record = hire(rng.randrange(num_ids), start, route, duration=duration)
    record["bike_id"] = rng.choice([12, rng.randint(-3, 70)])
    models = ["CLASSIC", "", " ", "CLASSIC\t", None] * 9 + ["\xa0PBSC_EBIKE"]
    record["bike_model"] = rng.choice(models)
    if rng.random() < 0.05:
        record["end_date"] = start - timedelta(seconds=rng.choice([0, 60]))
    dirty_names = [
        "",
        "Alpha",
        "alpha",
        "Bèta",
        'Line\n"break"',
        "Station 4",
        "Station 29",
    ]
    depots = [
        "Clapham Workshop",
        "PENTON electrical WORKSHOP",
        "Electrical workshop",
        "workshop",
    ]
    if rng.random() < 0.04:
        record["start_station_name"] = rng.choice(dirty_names)
    if rng.random() < 0.06:
        record["end_station_name"] = rng.choice(dirty_names + depots)
    if rng.random() < 0.05:
        record |= NO_END
    return _inject_nulls(rng, record, keep={"rental_id", "start_date"})


def _make_dirty_station(rng: random.Random, station_id: int) -> dict:
    return make_station(
        station_id,
        latitude=50 + rng.randrange(5) / 100,
        longitude=rng.randint(-2, 2) / 100,
        docks_count=rng.choice([0, 2, 10, 20, 20, 30]),
        install_date=date(2021, 12, station_id),
        removal_date=rng.choice([None, date(2022, 6, 3)]),
    )


def _inject_nulls(rng: random.Random, record: dict, keep: set[str]) -> dict:
    return {
        key: value
        for key, value in record.items()
        if key in keep or rng.random() > 0.06
    }


def _build_arrow_table(feed: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(FEED_SCHEMAS[feed]))
