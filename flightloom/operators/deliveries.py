"""Reports on issues that do not fail a load: duplicate files, schema drift and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.feeds import (
    ALERTS,
    EVENTS,
    GATES,
    JSON_FEEDS,
    MAINTENANCE,
    TURNAROUNDS,
    Feed,
)
from flightloom.functions.choices import value_by_feed
from flightloom.functions.clock import epoch_micros
from flightloom.functions.parsing import json_keys
from flightloom.operators.frames import union_all
from flightloom.operators.skew import salted_join
from flightloom.operators.timeline import with_running_aggregates
from flightloom.session import session_settings
from flightloom.sources import csv_files, json_files
from flightloom.sources.scratch import materialize

# The event time column of each feed that reports past events.
EVENT_TIME_COLUMNS = {
    TURNAROUNDS: "turnaround_end_ts",
    GATES: "allocation_ts",
    MAINTENANCE: "clearance_ts",
    EVENTS: "event_ts",
    ALERTS: "alert_ts",
}


def resent_files(files: DataFrame) -> DataFrame:
    """Find files that duplicate the content of an earlier file in the same feed under a new name.

    Loads track files by name, so these rows are double-counted everywhere except in clean flights.
    """
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    file_digests = materialize(
        files.select("file_name", "feed", "arrived_ts", digest), "file-digests"
    )
    originals = (
        file_digests.groupBy("feed", "digest")
        .agg(
            F.min(F.struct("arrived_ts", "file_name")).alias("first"),
            F.count("*").alias("files"),
        )
        .filter("files > 1")
    )
    return (
        salted_join(file_digests, originals, ["feed", "digest"])
        .filter(F.col("file_name") != F.col("first.file_name"))
        .select(
            "file_name", "feed", "arrived_ts", F.col("first.file_name").alias("copy_of")
        )
    )


def find_unknown_keys(documents: DataFrame) -> DataFrame:
    """Find top-level JSON keys that are not in their feed's schema, with document and file counts.

    ``resembles`` is the schema key that differs only in case. Its column does not get those values.
    """
    key = F.col("json_key")
    schema_keys = value_by_feed(
        JSON_FEEDS, lambda feed: F.lit([field.name for field in feed.fields])
    )
    return (
        documents.select(
            "feed", "file_name", F.explode_outer(json_keys("src")).alias("json_key")
        )
        .filter(
            key.isNotNull()
            & ~F.coalesce(F.array_contains(schema_keys, key), F.lit(False))
        )
        .groupBy("feed", "json_key")
        .agg(
            F.count("*").alias("documents"),
            F.count_distinct("file_name").alias("files"),
        )
        .withColumn(
            "resembles",
            F.when(F.array_contains(schema_keys, F.lower(key)), F.lower(key)),
        )
    )


def _arrival_lags(files: DataFrame, feed: Feed) -> DataFrame:
    """Compute each loaded record's lag from event time to arrival, rounded down to seconds."""
    if feed in JSON_FEEDS:
        documents = json_files.split_documents(
            files.filter(F.col("feed") == feed.table)
        )
        flagged = json_files.flag_unreadable(documents.dropna(subset="position"))
        records = json_files.shred(flagged, feed, "feed", "arrived_ts")
    else:
        records = csv_files.parse_valid_files(files, feed, "feed", "arrived_ts")
    lag_micros = epoch_micros(F.col("arrived_ts")) - epoch_micros(
        F.col(EVENT_TIME_COLUMNS[feed])
    )
    return records.withColumn("micros", lag_micros).selectExpr(
        "feed",
        "DATE(arrived_ts) AS arrival_date",
        "(micros - pmod(micros, 1000000)) DIV 1000000 AS lag",
    )


def compute_freshness(
    csv_deliveries: DataFrame, json_deliveries: DataFrame
) -> DataFrame:
    """Compute the exact p50, p95 and maximum lag per event-time feed and arrival date.

    Records are first counted per second of lag, then the running totals are computed in one-hour lag
    buckets. This way no single task sorts a whole day's records, or even its distinct lags.
    """
    group_keys = ["feed", "arrival_date"]
    lag = F.col("lag")
    count = F.col("count")
    lags = union_all(
        _arrival_lags(json_deliveries if feed in JSON_FEEDS else csv_deliveries, feed)
        for feed in EVENT_TIME_COLUMNS
    )
    with session_settings(lags.sparkSession, json_files.PARSING_SETTINGS):
        lag_counts = materialize(lags.groupBy(*group_keys, "lag").count(), "lag-counts")
    totals = lag_counts.groupBy(*group_keys).agg(
        F.sum(count).alias("records"),
        F.sum(F.when(lag.isNotNull(), count).otherwise(0)).alias("timed_records"),
    )
    histogram = lag_counts.dropna(subset="lag")
    cumulative = with_running_aggregates(
        histogram, group_keys, "lag", {"count": F.sum}, stretch=F.floor(lag / 3600)
    )

    def percentile(percent: int):
        meets_threshold = 100 * F.col("running_count") >= percent * F.col(
            "timed_records"
        )
        return F.min(F.when(meets_threshold, lag)).alias(f"p{percent}_lag")

    grouped = salted_join(cumulative, totals, group_keys).groupBy(*group_keys)
    lag_stats = grouped.agg(percentile(50), percentile(95), F.max(lag).alias("max_lag"))
    return totals.join(lag_stats, group_keys, "left")
