"""Test column expressions against Python's arithmetic and datetime results."""

import math
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from spokehouse.functions import exact, geo, text, trips, utc
from tests.compare import collect_as_map, collect_dicts
from tests.feeds import parse_utc, make_feed_df, hire


def test_ratio_rounds_halves_away_from_zero(spark):
    pairs = [(n, d) for n in range(-130, 131) for d in (1, 3, 4, 20, 60, 200)]
    pairs += [(10**13 + 1, 20), (10**13 - 1, 20), (2_010 * 10**9 - 1, 200 * 10**9)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for n, d, result in df.select("*", exact.ratio("n", col("d"))).collect():
        tenths = math.floor(abs(Fraction(10 * n, d)) + Fraction(1, 2))
        assert str(result) == str((tenths if n > 0 else -tenths) / 10)


def test_ratio_is_null_for_zero_denominator_or_null_input(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (None, 1)], "n long, d long")
    assert [row[0] for row in df.select(exact.ratio("n", col("d"))).collect()] == [
        None
    ] * 3


def test_mean_avoids_floating_point_error(spark):
    assert round((0.1 + 0.6) / 2, 1) == 0.3
    df = spark.createDataFrame([(0.1,), (0.6,), (None,)], "x double")
    assert df.agg(exact.mean("x", decimals=1)).first()[0] == 0.4


def test_date_parts_are_in_utc(spark):
    boundaries = [
        "1969-12-28",
        "1970-01-01",
        "2016-03-01",
        "2022-03-27 01:00",
        "2023-01-01",
    ]
    timestamps = [
        parse_utc(boundary) + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0)
    ]
    parts = (utc.day, utc.month, utc.year, utc.hour, utc.weekday, utc.hour_start)
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "t timestamp"
    ).select(
        "t",
        *(part("t").alias(part.__name__) for part in parts),
        utc.midnight(utc.day("t")).alias("midnight"),
        utc.date_id(utc.day("t")).alias("date_id"),
    )
    assert collect_dicts(df) == [
        {
            "t": t,
            "day": t.date(),
            "month": t.date().replace(day=1),
            "year": t.year,
            "hour": t.hour,
            "weekday": t.isoweekday() % 7 + 1,
            "hour_start": t.replace(minute=0, second=0, microsecond=0),
            "midnight": parse_utc(str(t.date())),
            "date_id": int(f"{t:%Y%m%d}"),
        }
        for t in timestamps
    ]


def test_trim_to_null_strips_only_unicode_whitespace(spark):
    expected = {"\xa0a b\t": "a b", "　 \x85": None, "": None, "​x\x1f": "​x\x1f"}
    df = spark.createDataFrame([(raw,) for raw in expected], "raw string")
    assert (
        collect_as_map(df.withColumn("tidy", text.trim_to_null("raw")), "raw", "tidy")
        == expected
    )


@pytest.mark.parametrize(
    ("ends", "km"),
    [
        ((51.5, -0.1, 51.5, -0.1), 0.0),
        ((50.0, 0.0, 51.0, 0.0), pytest.approx(111.045)),
        ((0.0, 179.5, 0.0, -179.5), pytest.approx(111.045)),
        ((37.0, 10.0, -37.0, -170.0), pytest.approx(180 * 111.045)),
        ((51.5, None, 51.5, -0.1), None),
    ],
)
def test_distance(spark, ends, km):
    df = spark.createDataFrame([ends], "a double, b double, c double, d double")
    assert df.select(geo.distance_km(*df.columns)).first()[0] == km


def test_segment_rules_can_be_overridden(spark):
    early_sunday_df = make_feed_df(spark, [hire(1, "2022-06-05 00:30")])
    custom_rules = [
        trips.SegmentRule("nightlife", utc.WEEKEND, 0, 4),
        *trips.SEGMENT_RULES[1:],
    ]
    segments_df = early_sunday_df.select(
        trips.trip_segment(), trips.trip_segment(custom_rules)
    )
    assert tuple(segments_df.first()) == ("night", "nightlife")
