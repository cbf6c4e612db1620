"""Tests comparing the time-series operators with brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from flightloom.functions.clock import ceil_time, floor_time, format_timestamp
from flightloom.operators.timeline import (
    with_covered_time,
    as_of_join,
    with_lookahead_aggregates,
    with_running_aggregates,
)
from tests.support import assert_same_rows, parse_ts, create_df

SCHEMA = "key string, at timestamp_ntz, value bigint"


def generate_readings(seed, count, start="2024-03-08"):
    rng = random.Random(seed)

    def generate_timestamp():
        return parse_ts(start) + timedelta(
            hours=rng.randrange(120), microseconds=rng.randrange(2)
        )

    return [
        (rng.choice("aaabc"), generate_timestamp(), rng.randrange(50))
        for _ in range(count)
    ]


@pytest.mark.parametrize("include_current", [True, False])
def test_running_sum_accumulates_across_days(spark, include_current):
    rows = list({row[:2]: row for row in generate_readings(1, 150)}.values())
    expected = []
    for key, time, value in rows:
        window_values = [v for k, t, v in rows if k == key and t < time] + [
            value
        ] * include_current
        expected.append(
            (key, time, value, sum(window_values) if window_values else None)
        )
    result = with_running_aggregates(
        create_df(spark, SCHEMA, rows), ["key"], "at", {"value": F.sum}, include_current
    )
    assert_same_rows(result, expected)


def test_covered_time_counts_overlaps_once(spark):
    rng = random.Random(6)
    intervals = [
        (rng.choice("aab"), rng.randrange(300), rng.randrange(1, 6)) for _ in range(80)
    ]
    intervals += [*intervals[:5], ("a", 10, 100), ("c", 0, 1)]
    base_ts = parse_ts("2024-03-08")
    hour = timedelta(hours=1)
    rows = [
        (k, base_ts + start * hour, base_ts + (start + n) * hour)
        for k, start, n in intervals
    ]
    hours_by_key = Counter(
        key
        for key, _ in {(k, start + h) for k, start, n in intervals for h in range(n)}
    )

    intervals_df = create_df(
        spark, "key string, start timestamp_ntz, end timestamp_ntz", rows
    )
    result = (
        with_covered_time(intervals_df, ["key"], "start", "end")
        .groupBy("key")
        .sum("covered")
    )
    assert_same_rows(
        result, [(key, count * 3_600_000_000) for key, count in hours_by_key.items()]
    )


def test_as_of_join_matches_latest_record(spark):
    right_rows = generate_readings(2, 40) + [
        ("a", None, 99),
        ("d", parse_ts("1999-01-01"), 1),
    ]
    left_rows = [row[:2] for row in generate_readings(3, 200) + right_rows[:40]] + [
        ("d", parse_ts("2030-01-01"))
    ]
    expected = []
    for key, time in left_rows:
        candidates = [(t, v) for k, t, v in right_rows if k == key and t and t <= time]
        expected.append((key, time, max(candidates, default=None)))
    left_df = create_df(spark, "key string, at timestamp_ntz", left_rows)
    assert_same_rows(
        as_of_join(left_df, create_df(spark, SCHEMA, right_rows), "key", "at"), expected
    )


@pytest.mark.parametrize("start", ["2024-03-08", "1969-12-30"])
def test_lookahead_window_bounds_are_inclusive(spark, start):
    horizon = timedelta(hours=3)
    right_rows = generate_readings(4, 200, start)
    left_rows = [row[:2] for row in generate_readings(5, 300, start)]
    expected = []
    for key, time in left_rows:
        window_values = [
            v for k, t, v in right_rows if k == key and time <= t <= time + horizon
        ]
        expected.append((key, time, max(window_values, default=None)))
    left_df = create_df(spark, "key string, at timestamp_ntz", left_rows)
    right_df = create_df(spark, SCHEMA, right_rows)
    assert_same_rows(
        with_lookahead_aggregates(
            left_df, right_df, "key", "at", horizon, {"value": F.max}
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("time", "floor", "ceiling"),
    [
        ("2024-03-10 02:30:00.000001", "2024-03-10 02:30", "2024-03-10 02:35"),
        ("2024-03-10 02:30:00", "2024-03-10 02:30", "2024-03-10 02:30"),
        ("1969-12-31 23:59:59.500000", "1969-12-31 23:55", "1970-01-01 00:00"),
    ],
)
def test_timestamp_functions_ignore_session_time_zone(spark, time, floor, ceiling):
    step, ts_col = timedelta(minutes=5), F.col("t")
    row = create_df(spark, "t timestamp_ntz", [(parse_ts(time),)]).select(
        floor_time(ts_col, step), ceil_time(ts_col, step), format_timestamp(ts_col)
    )
    assert row.first() == (parse_ts(floor), parse_ts(ceiling), time[:19])
