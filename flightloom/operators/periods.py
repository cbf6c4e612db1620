"""Time intervals: schedule version history and aircraft downtime periods."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.feeds import FLIGHTS
from flightloom.functions.clock import MICROSECOND, epoch_micros
from flightloom.operators.cleanse import flight_version, passes
from flightloom.operators.frames import sum_columns, union_all
from flightloom.operators.timeline import with_running_aggregates


def schedule_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the clean values for each raw flight id.

    ``versions`` holds raw flight rows with their file's ``arrived_ts``, which is null for the
    initial load. Only the top-ranked row per id and arrival time is shuffled, so even a hot key's
    window partition has at most one row per file arrival.
    """
    version_window = Window.partitionBy("raw_flight_id").orderBy("valid_from")
    tracked_values = F.struct(*FLIGHTS.columns)
    return (
        versions.filter(passes(FLIGHTS))
        .groupBy(
            F.col("flight_id").alias("raw_flight_id"),
            F.col("arrived_ts").alias("valid_from"),
        )
        .agg(F.min(flight_version(FLIGHTS.columns)).alias("best"))
        .withColumn("best", F.min("best").over(version_window))
        .selectExpr(
            "raw_flight_id", "valid_from", "raw_flight_id AS flight_id", "best.*"
        )
        .selectExpr(
            "raw_flight_id", "valid_from", *FLIGHTS.normalisation(FLIGHTS.columns)
        )
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(version_window)),
        )
        .filter("NOT unchanged")
        .select(
            "raw_flight_id",
            F.row_number().over(version_window).alias("version"),
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
            *FLIGHTS.columns,
        )
    )


def find_downtime_periods(maintenance: DataFrame, flights: DataFrame) -> DataFrame:
    """Find aircraft downtime periods, from first issue to clearance, and count affected flights.

    Maintenance decisions and departures are unioned into one timeline and grouped by the most
    recent preceding clearance, which avoids a range join between periods and flights.
    """
    event_ts = F.col("at")
    status = F.col("decision.status")
    decisions = maintenance.dropna(subset=["clearance_ts", "status"]).select(
        "aircraft_id",
        F.col("clearance_ts").alias("at"),
        F.struct("maintenance_event_id", "status").alias("decision"),
    )
    departures = flights.selectExpr(
        "aircraft_id", "scheduled_departure_ts AS at", "1 AS flights"
    )
    timeline = (
        union_all([decisions, departures])
        .groupBy("aircraft_id", "at")
        .agg(F.max("decision").alias("decision"), *sum_columns("flights"))
        .withColumn("cleared", F.when(status == "CLEARED", event_ts))
        .withColumn("issue", F.when(status != "CLEARED", event_ts))
    )
    aggregates = {"cleared": F.max, "issue": F.max}
    running_state = with_running_aggregates(
        timeline, ["aircraft_id"], "at", aggregates, include_current=False
    )

    last_issue = F.coalesce("issue", "running_issue")
    last_clearance = F.coalesce("cleared", "running_cleared")
    is_down = F.coalesce(last_issue > last_clearance, last_issue.isNotNull())
    start_ts = F.min("issue")
    end_ts = F.max("cleared")
    hours = (epoch_micros(end_ts) - epoch_micros(start_ts)) / (
        timedelta(hours=1) // MICROSECOND
    )
    return (
        running_state.groupBy("aircraft_id", "running_cleared")
        .agg(
            start_ts.alias("start_ts"),
            end_ts.alias("end_ts"),
            hours.alias("hours"),
            F.count("issue").alias("issues"),
            F.sum(F.when(is_down, F.col("flights")).otherwise(0)).alias(
                "flights_affected"
            ),
        )
        .filter("issues > 0")
        .drop("running_cleared")
    )
