"""Data quality reports for feed owners: reconciliation, reject reasons and unmatched references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom import feeds
from flightloom.feeds import FEEDS, FLIGHTS, Feed
from flightloom.functions.text import normalise_code
from flightloom.operators.audit import summary_count_columns, summarise_versions
from flightloom.operators.cleanse import CleanFeedProvider, flatten, passes
from flightloom.operators.frames import (
    with_labels,
    placeholder_rows,
    sum_columns,
    union_all,
)
from flightloom.sources.tables import FeedReader

# Maps each parent feed to its key column and the child feeds that reference it.
_FOREIGN_KEYS = {
    FLIGHTS: (
        "flight_id",
        (feeds.CREW, feeds.GATES, feeds.TURNAROUNDS, feeds.EVENTS, feeds.ALERTS),
    ),
    feeds.AIRCRAFT: ("aircraft_id", (FLIGHTS, feeds.MAINTENANCE)),
}


def _count_validation_outcomes(
    raw_df: DataFrame, feed: Feed, current_year: int | None
) -> DataFrame:
    """Return partial counts of raw rows: total, rejected, both clean and rejected, and neither."""
    if feed is FLIGHTS:
        top_version_is_valid = F.col("leader.passes")
        return summarise_versions(raw_df).select(
            F.col("versions").alias("raw_rows"),
            summary_count_columns()["invalid_records"].alias("rejected_rows"),
            F.when(
                F.col("any_valid") & ~top_version_is_valid.eqNullSafe(True), 1
            ).alias("in_both"),
            F.when(top_version_is_valid.isNull(), 1).alias("in_neither"),
        )
    is_valid = passes(feed, current_year)
    return flatten(raw_df, feed).select(
        F.lit(1).alias("raw_rows"),
        F.when(~is_valid, 1).alias("rejected_rows"),
        F.lit(0).alias("in_both"),
        F.when(is_valid.isNull(), 1).alias("in_neither"),
    )


def reconcile(
    read_raw: FeedReader, read_clean: CleanFeedProvider, current_year: int | None = None
) -> DataFrame:
    """Reconcile raw row counts against the stored clean tables, returning one row per feed.

    ``raw_rows = clean_rows + rejected_rows - in_both + in_neither`` unless a clean table is stale.
    """
    counts = sum_columns(
        "raw_rows", "clean_rows", "rejected_rows", "in_both", "in_neither"
    )

    def reconcile_feed(feed: Feed) -> DataFrame:
        clean_rows = read_clean(feed).select(F.lit(1).alias("clean_rows"))
        outcomes = union_all(
            [clean_rows, _count_validation_outcomes(read_raw(feed), feed, current_year)]
        )
        return with_labels(outcomes.agg(*counts), feed=feed.name)

    return union_all(map(reconcile_feed, FEEDS))


def count_reject_reasons(
    read_raw: FeedReader, current_year: int | None = None
) -> DataFrame:
    """Count violations by feed and validation rule. A row is counted once per rule it fails."""

    def count_violations(feed: Feed) -> DataFrame:
        conditions = feed.conditions(current_year).items()
        counts = [
            F.count_if(~F.expr(condition)).alias(reason)
            for reason, condition in conditions
        ]
        if feed is FLIGHTS:
            superseded = F.count("flight_id") - F.count_distinct("flight_id")
            counts.append(superseded.alias("superseded"))
        by_reason = flatten(read_raw(feed), feed).agg(*counts)
        return with_labels(
            by_reason.unpivot([], None, "reason", "rejected_rows"), feed=feed.name
        )

    return union_all(map(count_violations, FEEDS)).filter("rejected_rows > 0")


def count_unmatched_references(read_clean: CleanFeedProvider) -> DataFrame:
    """Count each feed's clean rows with unmatched foreign keys, and those fixable by normalising.

    Parent ids are always normalised, so a single join on the normalised key gives both counts.
    """

    def check_references(parent: Feed) -> DataFrame:
        key_col, children = _FOREIGN_KEYS[parent]
        references = union_all(
            with_labels(read_clean(child, key_col), feed=child.name)
            for child in children
        )
        key_counts = references.groupBy(
            "feed", normalise_code(key_col).alias("id")
        ).agg(
            F.count("*").alias("clean_rows"),
            F.count_if(F.col(key_col) != normalise_code(key_col)).alias("untidy_rows"),
        )
        parent_keys = (
            read_clean(parent, key_col)
            .toDF("id")
            .distinct()
            .withColumn("known", F.lit(True))
        )
        fixable_count = F.when(F.col("known"), F.col("untidy_rows"))
        outcomes = key_counts.join(parent_keys, "id", "left").select(
            "feed",
            "clean_rows",
            F.coalesce(fixable_count, "clean_rows").alias("unmatched_rows"),
            fixable_count.alias("fixable_rows"),
        )
        placeholders = placeholder_rows(
            key_counts.sparkSession, "feed", [child.name for child in children]
        )
        return with_labels(union_all([outcomes, placeholders]), parent=parent.name)

    return (
        union_all(map(check_references, _FOREIGN_KEYS))
        .groupBy("feed", "parent")
        .agg(*sum_columns("clean_rows", "unmatched_rows", "fixable_rows"))
    )
