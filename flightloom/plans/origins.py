"""Keep punctuality metrics per origin airport in sync with the stored star schema.

Events, turnarounds and alerts are pre-aggregated once per flight id and joined to flights only in
the final aggregation. This handles late-arriving flights and flights whose origin changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.feeds import ALERTS, EVENTS, TURNAROUNDS
from flightloom.functions.punctuality import ON_TIME_PERCENTAGE, is_delayed
from flightloom.operators.cleanse import CleanFeedProvider, make_clean_feed_provider
from flightloom.operators.frames import sum_columns, union_all
from flightloom.operators.skew import fits_broadcast
from flightloom.plans.warehouse import Warehouse
from flightloom.schema import (
    CHANGED_FLIGHTS,
    DIM_FLIGHT,
    OPERATIONS,
    ORIGIN_PUNCTUALITY,
)
from flightloom.session import hash_joins
from flightloom.sources.scratch import job_scratch, materialize
from flightloom.sources.store import Snapshot

_ACTIVITY_TABLE = "flight_activity"
_TOTALS_TABLE = "origin_totals"

_FLIGHT_METRICS = ("total_flights", "delayed_flights", "breaches", "alerts")
_ORIGIN_METRICS = ("flights", "operations", *_FLIGHT_METRICS)


def _aggregate_flight_activity(clean: CleanFeedProvider) -> DataFrame:
    """Count events, delays, breaches and alerts per flight id, including unknown flights."""
    one = F.lit(1)
    delayed = is_delayed().cast("int").alias("delayed_flights")
    at_risk = clean(TURNAROUNDS).filter("readiness_status = 'AT_RISK'")
    feed_metrics = [
        clean(EVENTS).select("flight_id", one.alias("total_flights"), delayed),
        at_risk.select("flight_id", one.alias("breaches")),
        clean(ALERTS).select("flight_id", one.alias("alerts")),
    ]
    return (
        union_all(feed_metrics).groupBy("flight_id").agg(*sum_columns(*_FLIGHT_METRICS))
    )


def _origin_totals(
    star: Snapshot, activity: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Aggregate metrics by origin airport, optionally restricted to the given flight ids."""
    flights = star.read(DIM_FLIGHT.name)
    operations = star.read(OPERATIONS.name)
    if ids is not None:
        flights = materialize(flights.join(ids, "flight_id", "left_semi"), "flights")
        operations = operations.join(flights, DIM_FLIGHT.key, "left_semi")
        activity = activity.join(ids, "flight_id", "left_semi")
    operation_counts = operations.groupBy(DIM_FLIGHT.key).agg(
        F.count("*").alias("operations")
    )
    return (
        flights.withColumn("flights", F.lit(1))
        .join(operation_counts, DIM_FLIGHT.key, "left")
        .join(
            activity.groupBy("flight_id").agg(*sum_columns(*_FLIGHT_METRICS)),
            "flight_id",
            "left",
        )
        .groupBy("origin_airport")
        .agg(*sum_columns(*_ORIGIN_METRICS))
    )


def update_origin_punctuality(warehouse: Warehouse) -> None:
    """Update the live table to the star schema's latest commit.

    A rebuild triggers a full recompute. After an incremental refresh, only affected flight ids are
    recomputed: their old contribution is subtracted and their new one added. If there are too many
    ids to broadcast, the stored counts are re-aggregated instead, which is cheaper than filtering.
    """
    star = warehouse.curated.snapshot()
    target = warehouse.live(ORIGIN_PUNCTUALITY)
    raw = warehouse.raw_feeds(star.notes["raw_commit"])
    year = star.notes["current_year"]
    with hash_joins(warehouse.spark), job_scratch(
        warehouse.spark
    ), target.commit() as commit:
        previous_star = warehouse.curated.snapshot(commit.notes.get("star_commit", 0))
        if previous_star.number == star.number:
            return
        if previous_star.number < star.notes.get("built_in", 1):
            activity = commit.replace(
                _ACTIVITY_TABLE,
                _aggregate_flight_activity(make_clean_feed_provider(raw, year)),
            )
            totals = _origin_totals(star, activity)
        else:
            incremental_feeds = make_clean_feed_provider(
                raw.loaded_since(previous_star.notes["raw_commit"]), year
            )
            new_activity_ids = commit.append(
                _ACTIVITY_TABLE, _aggregate_flight_activity(incremental_feeds)
            ).select("flight_id")
            changed_ids = star.appended_since(
                CHANGED_FLIGHTS, previous_star.number, "flight_id string"
            )
            ids = materialize(
                new_activity_ids.union(changed_ids).distinct(), "flight-ids"
            )
            if fits_broadcast(ids):
                old_contribution = _origin_totals(
                    previous_star, commit.base.read(_ACTIVITY_TABLE), ids
                )
                parts = [
                    commit.read(_TOTALS_TABLE),
                    old_contribution.withColumns(
                        {metric: -F.col(metric) for metric in _ORIGIN_METRICS}
                    ),
                    _origin_totals(star, commit.read(_ACTIVITY_TABLE), ids),
                ]
                totals = (
                    union_all(parts)
                    .groupBy("origin_airport")
                    .agg(*sum_columns(*_ORIGIN_METRICS))
                )
            else:
                totals = _origin_totals(star, commit.read(_ACTIVITY_TABLE))
        punctuality = commit.replace(
            _TOTALS_TABLE, totals.filter("flights > 0")
        ).selectExpr(
            "origin_airport",
            "operations",
            "total_flights",
            "delayed_flights",
            f"{ON_TIME_PERCENTAGE} AS on_time_percentage",
            "breaches",
            "alerts",
        )
        commit.replace(ORIGIN_PUNCTUALITY, punctuality)
        commit.notes["star_commit"] = star.number
