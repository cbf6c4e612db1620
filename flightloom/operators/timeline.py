"""Running aggregates, as-of joins and look-ahead windows that avoid range joins.

A window partitioned only by key sends all of a key's rows to one task. These windows also partition
by time bucket, and state is carried between buckets as a single summary row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightloom.functions.clock import epoch_micros, floor_time
from flightloom.operators.frames import union_all
from flightloom.operators.skew import salted_join

Aggregates = Mapping[str, Callable[[str], Column]]
"""Maps each column to ``F.sum``, ``F.min`` or ``F.max``, all of which can merge partial results."""


def _build_agg_exprs(aggregates: Aggregates) -> list[Column]:
    return [agg_fn(column).alias(column) for column, agg_fn in aggregates.items()]


def _build_window_exprs(
    aggregates: Aggregates, window: WindowSpec, prefix: str = ""
) -> list[Column]:
    return [
        agg_fn(column).over(window).alias(prefix + column)
        for column, agg_fn in aggregates.items()
    ]


def cumulative_window(window: WindowSpec, include_current: bool = True) -> WindowSpec:
    """Frame an ordered window over all preceding rows and, optionally, the current row."""
    return window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Aggregates,
    include_current: bool = True,
    stretch: Column | None = None,
) -> DataFrame:
    """Add ``running_<column>`` for each column in ``aggregates``, per key and in time order.

    The input must have at most one row per key and timestamp. ``stretch`` defines the time bucket
    (one day by default). Each bucket is processed independently, seeded with one carry-over row that
    aggregates all earlier buckets.
    """
    stretch = F.col(time_col).cast("date") if stretch is None else stretch
    bucketed = df.withColumns({"_stretch": stretch, "_real": F.lit(True)})
    prior_buckets = cumulative_window(
        Window.partitionBy(*keys).orderBy("_stretch"), include_current=False
    )
    carry_over = (
        bucketed.groupBy(*keys, "_stretch")
        .agg(*_build_agg_exprs(aggregates))
        .select(
            *keys,
            "_stretch",
            F.lit(False).alias("_real"),
            *_build_window_exprs(aggregates, prior_buckets),
        )
    )
    bucket_window = cumulative_window(
        Window.partitionBy(*keys, "_stretch").orderBy("_real", time_col),
        include_current,
    )
    return (
        union_all([bucketed, carry_over])
        .select("*", *_build_window_exprs(aggregates, bucket_window, "running_"))
        .filter("_real")
        .drop("_stretch", "_real")
    )


def with_covered_time(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Prepare intervals so their durations can be summed by key without double-counting overlaps.

    Per key, the new ``covered`` column sums to the microseconds covered by at least one interval.
    Each interval contributes only the time past the latest end of the preceding ones. These
    durations are appended as separate rows, with nulls in all other non-key columns.
    """
    intervals = intervals.withColumn("until", epoch_micros(F.col(end_col)))
    effective_start = F.greatest(epoch_micros(F.col(start_col)), "running_until")
    covered = F.greatest(F.col("until") - effective_start, F.lit(0)).alias("covered")
    max_end_agg = {"until": F.max}
    starts = intervals.groupBy(*keys, start_col).agg(*_build_agg_exprs(max_end_agg))
    running_ends = with_running_aggregates(
        starts, keys, start_col, max_end_agg, include_current=False
    )
    return union_all([intervals.drop("until"), running_ends.select(*keys, covered)])


def as_of_join(
    probes: DataFrame, records: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add a ``latest`` struct with the key's last record at or before each probe's time, or null.

    Both sides must use the same key and time column names. Timestamp ties go to the greatest record,
    comparing the remaining columns in order. Records with a null key or timestamp are ignored.
    """
    value_cols = [column for column in records.columns if column not in (key, time_col)]
    valid_records = records.dropna(subset=[key, time_col]).select(
        key, time_col, F.struct(time_col, *value_cols).alias("record")
    )
    probe_times = probes.select(key, time_col, F.lit(True).alias("asked"))
    timeline = (
        union_all([valid_records, probe_times])
        .groupBy(key, time_col)
        .agg(*_build_agg_exprs({"record": F.max, "asked": F.max}))
    )
    latest_records = (
        with_running_aggregates(timeline, [key], time_col, {"record": F.max})
        .filter("asked")
        .select(key, time_col, F.col("running_record").alias("latest"))
    )
    return salted_join(probes, latest_records, [key, time_col], "left").select(
        *probes.columns, "latest"
    )


def with_lookahead_aggregates(
    probes: DataFrame,
    records: DataFrame,
    key: str,
    time_col: str,
    horizon: timedelta,
    aggregates: Aggregates,
) -> DataFrame:
    """Add ``min`` or ``max`` aggregates of same-key records in each probe's look-ahead window.

    The window runs from the probe's timestamp to ``horizon`` later, both inclusive. Time is bucketed
    into blocks of length ``horizon``, so each window is a suffix of one block plus a prefix of the
    next. Both are running aggregates (van Herk, 1992), so the cost is linear at any record density.
    """
    timestamp = F.col(time_col)
    starts = probes.select(key, time_col, F.lit(True).alias("opens"))
    ends = probes.select(
        key, (timestamp + horizon).alias(time_col), F.lit(True).alias("closes")
    )
    timeline = (
        union_all([records.select(key, time_col, *aggregates), starts, ends])
        .groupBy(key, time_col)
        .agg(*_build_agg_exprs({**aggregates, "opens": F.max, "closes": F.max}))
        .withColumn("block", floor_time(timestamp, horizon))
    )

    def build_partial(flag_col: str, probe_time: Column, order: Column) -> Column:
        values = _build_window_exprs(
            aggregates,
            cumulative_window(Window.partitionBy(key, "block").orderBy(order)),
        )
        return F.struct(
            F.col(flag_col).alias("asked"), probe_time.alias(time_col), *values
        )

    suffix = build_partial("opens", timestamp, timestamp.desc())
    prefix = build_partial("closes", timestamp - horizon, timestamp.asc())
    lookahead_aggs = (
        timeline.select(key, F.array(suffix, prefix).alias("halves"))
        .select(key, F.inline("halves"))
        .filter("asked")
        .groupBy(key, time_col)
        .agg(*_build_agg_exprs(aggregates))
    )
    return salted_join(probes, lookahead_aggs, [key, time_col], "left")
