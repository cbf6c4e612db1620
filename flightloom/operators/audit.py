"""Audit log for the flights feed: total, valid and rejected record counts.

Rejected flights are counted from one summary row per raw id rather than listed, which avoids a
ranking window and pre-aggregates hot keys before the shuffle. Summaries of different deliveries can
be merged, so streams and replays can update the counts incrementally.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.feeds import FLIGHTS
from flightloom.functions.clock import ceil_time, timestamp_ntz_literal
from flightloom.operators.cleanse import flight_version, passes
from flightloom.operators.frames import with_labels, sum_columns, union_all
from flightloom.operators.timeline import with_running_aggregates

AUDIT_INTERVAL = timedelta(minutes=5)
AUDITED_TABLE = FLIGHTS.table.upper()
COUNT_COLUMNS = ("total_records", "valid_records", "invalid_records")
AUDIT_SCHEMA = (
    "table_name string, load_ts timestamp_ntz, "
    "total_records bigint, valid_records bigint, invalid_records bigint"
)

# Aggregate function per column for merging summaries of the same id.
_SUMMARY_AGGREGATES = {"versions": F.sum, "any_valid": F.max, "leader": F.min}


def summarise_versions(raw_flights: DataFrame, *extra_keys: str) -> DataFrame:
    """Summarise each raw flight id: row count, whether any row is valid, and top-ranked version."""
    is_valid = passes(FLIGHTS)
    rule_columns = [
        column for column in FLIGHTS.columns if column in FLIGHTS.validity()
    ]
    return raw_flights.groupBy("flight_id", *extra_keys).agg(
        F.count("*").alias("versions"),
        F.max(is_valid.eqNullSafe(True)).alias("any_valid"),
        F.min(flight_version(rule_columns).withField("passes", is_valid)).alias(
            "leader"
        ),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Combine summaries of different deliveries into one per id."""
    aggregates = (
        agg_fn(column).alias(column) for column, agg_fn in _SUMMARY_AGGREGATES.items()
    )
    return summaries.groupBy("flight_id").agg(*aggregates)


def summary_count_columns() -> dict[str, Column]:
    """Return per-summary counts. All versions are rejected but a top-ranked one that fails no rule."""
    versions = F.col("versions")
    return {
        "total_records": versions,
        "valid_records": F.col("any_valid").cast("bigint"),
        "invalid_records": F.when(~F.col("leader.passes"), versions).otherwise(
            versions - 1
        ),
    }


def audit_count_deltas(summaries: DataFrame, sign: int = 1) -> DataFrame:
    """Return each summary's contribution to the audit counts. A negative ``sign`` retracts it."""
    return summaries.select(
        *((count * sign).alias(name) for name, count in summary_count_columns().items())
    )


def build_audit_row(counts: DataFrame, load_ts: datetime) -> DataFrame:
    """Sum partial counts into a single audit row."""
    totals = counts.select(
        timestamp_ntz_literal(load_ts).alias("load_ts"), *sum_columns(*COUNT_COLUMNS)
    )
    return with_labels(totals, table_name=AUDITED_TABLE)


def audit_flights(raw_flights: DataFrame, load_ts: datetime) -> DataFrame:
    """Count raw, clean and rejected flights. Clean plus rejected may differ from the raw count."""
    return build_audit_row(audit_count_deltas(summarise_versions(raw_flights)), load_ts)


def replay_audit(
    initial_rows: DataFrame,
    loaded_rows: DataFrame,
    files: DataFrame,
    interval: timedelta = AUDIT_INTERVAL,
) -> DataFrame:
    """Reconstruct the audit rows that would have been logged as the flight ``files`` arrived.

    ``loaded_rows`` holds the rows loaded from ``files``, and both have an ``arrived_ts``. Returns one
    row per interval in which a file arrived. To avoid recounting every interval, deltas are computed
    per id for the intervals it appears in and then summed cumulatively. ``initial_rows`` get a null
    ``load_ts``, so they sort first.
    """
    load_ts = ceil_time(F.col("arrived_ts"), interval).alias("load_ts")
    window = Window.partitionBy("flight_id").orderBy("load_ts")
    deltas = (
        summarise_versions(
            union_all([initial_rows, loaded_rows.select("*", load_ts)]), "load_ts"
        )
        .withColumns(
            {
                column: agg_fn(column).over(window)
                for column, agg_fn in _SUMMARY_AGGREGATES.items()
            }
        )
        .withColumns(summary_count_columns())
        .select(
            "load_ts",
            *(
                (F.col(name) - F.lag(name, 1, 0).over(window)).alias(name)
                for name in COUNT_COLUMNS
            ),
        )
    )
    interval_deltas = (
        union_all([deltas, files.select(load_ts)])
        .groupBy("load_ts")
        .agg(*sum_columns(*COUNT_COLUMNS))
    )
    cumulative = (
        with_running_aggregates(
            interval_deltas, [], "load_ts", dict.fromkeys(COUNT_COLUMNS, F.sum)
        )
        .dropna(subset="load_ts")
        .select(
            "load_ts", *(F.col(f"running_{name}").alias(name) for name in COUNT_COLUMNS)
        )
    )
    return with_labels(cumulative, table_name=AUDITED_TABLE)
