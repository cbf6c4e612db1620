"""Flight-level operational analytics.

These read the clean feeds because the fact tables fan out by tag and crew key. Each feed is
aggregated to one row per flight before it is joined, which avoids both fan-out and skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.feeds import ALERTS, CREW, EVENTS, FLIGHTS, GATES, TURNAROUNDS
from flightloom.functions.clock import MICROSECOND, epoch_micros, month_start
from flightloom.functions.punctuality import delay_or_zero, is_delayed
from flightloom.functions.text import normalise_code
from flightloom.operators.cleanse import CleanFeedProvider
from flightloom.operators.skew import salted_join
from flightloom.operators.timeline import as_of_join
from flightloom.sources.scratch import materialize


def worst_delays(events: DataFrame) -> DataFrame:
    """Return the maximum reported delay for each flight id."""
    return events.groupBy("flight_id").agg(F.max(delay_or_zero()).alias("max_delay"))


def delayed_flights(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Return flights whose id has at least one event reporting a delay."""
    delayed_ids = events.filter(is_delayed()).select("flight_id").distinct()
    return flights.join(delayed_ids, "flight_id", "left_semi")


def _latest_value(df: DataFrame, value_col: str, time_col: str) -> DataFrame:
    """Return the latest value per flight. Null timestamps rank last; ties take the lowest value."""
    sort_key = F.struct(
        F.isnull(time_col),
        -epoch_micros(F.col(time_col)),
        F.isnull(value_col),
        value_col,
    )
    return df.groupBy("flight_id").agg(F.min(sort_key)[value_col].alias(value_col))


def operations_board(read_clean: CleanFeedProvider) -> DataFrame:
    """Return each flight's latest gate and readiness, crew and alert counts, and maximum delay."""
    board = read_clean(
        FLIGHTS,
        "flight_id",
        "origin_airport",
        "destination_airport",
        "scheduled_departure_ts",
    )
    for summary in (
        _latest_value(read_clean(GATES), "gate_number", "allocation_ts"),
        _latest_value(read_clean(TURNAROUNDS), "readiness_status", "turnaround_end_ts"),
        read_clean(CREW)
        .groupBy("flight_id")
        .agg(F.count_distinct("crew_id").alias("crew_count")),
        read_clean(ALERTS)
        .groupBy("flight_id")
        .agg(F.count_distinct("alert_id").alias("alert_count")),
        worst_delays(read_clean(EVENTS)),
    ):
        board = board.join(summary, "flight_id", "left")
    return board.fillna(0, ["crew_count", "alert_count"])


def monthly_punctuality(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Compute total, reported and delayed flights and on-time percentage by origin and month."""
    reported_count = F.count("max_delay")
    delayed_count = F.count_if(is_delayed("max_delay"))
    return (
        flights.join(worst_delays(events), "flight_id", "left")
        .groupBy(
            "origin_airport",
            month_start(F.col("scheduled_departure_ts")).alias("month"),
        )
        .agg(
            F.count("*").alias("flights"),
            reported_count.alias("reported_flights"),
            delayed_count.alias("delayed_flights"),
            F.try_divide(
                100.0 * (reported_count - delayed_count), reported_count
            ).alias("on_time_percentage"),
        )
    )


def readiness_delay_impact(
    flights: DataFrame, turnarounds: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare maximum delays of flights with and without an at-risk turnaround, by origin."""
    any_at_risk = F.bool_or(F.col("readiness_status") == "AT_RISK")
    readiness = turnarounds.groupBy("flight_id").agg(
        F.when(any_at_risk, "AT_RISK").otherwise("READY").alias("readiness_status")
    )
    return (
        flights.join(readiness, "flight_id")
        .join(worst_delays(events), "flight_id")
        .groupBy("origin_airport", "readiness_status")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_delayed("max_delay")).alias("delayed_flights"),
            F.avg("max_delay").alias("avg_delay"),
        )
    )


def top_delay_reasons(
    flights: DataFrame, events: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` delay reasons per origin, ranked by distinct delayed flight ids.

    Spark applies the rank limit within each partition before shuffling by origin.
    """
    delay_reasons = (
        events.filter(is_delayed())
        .select("flight_id", normalise_code("delay_reason").alias("delay_reason"))
        .filter("delay_reason != ''")
    )
    origins = flights.select("flight_id", "origin_airport").distinct()
    rank_window = Window.partitionBy("origin_airport").orderBy(
        F.desc("count"), "delay_reason"
    )
    return (
        salted_join(delay_reasons.distinct(), origins, "flight_id")
        .groupBy("origin_airport", "delay_reason")
        .count()
        .withColumn("reason_rank", F.row_number().over(rank_window))
        .filter(F.col("reason_rank") <= top_n)
        .selectExpr(
            "origin_airport", "reason_rank", "delay_reason", "count AS delayed_flights"
        )
    )


def alert_sla_breaches(alerts: DataFrame) -> DataFrame:
    """Count delay estimates above the SLA and sum the excess minutes, by airport and alert type."""
    estimate = F.col("delay_estimate")
    threshold = F.col("sla_threshold")
    is_breach = estimate > threshold
    group_keys = (
        normalise_code(column).alias(column)
        for column in ("impacted_airport", "alert_type")
    )
    return alerts.groupBy(*group_keys).agg(
        F.count("*").alias("alerts"),
        F.count(is_breach).alias("measured"),
        F.count_if(is_breach).alias("breaches"),
        F.sum(F.when(is_breach, estimate - threshold).otherwise(0)).alias(
            "excess_minutes"
        ),
    )


def clearance_at_departure(flights: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Join each flight to its aircraft's latest maintenance decision at or before departure."""
    time_col = "scheduled_departure_ts"
    decisions = maintenance.select(
        "aircraft_id",
        F.col("clearance_ts").alias(time_col),
        "maintenance_event_id",
        "status",
    )
    departures = materialize(
        flights.select("flight_id", "aircraft_id", time_col), "departures"
    )
    return as_of_join(departures, decisions, "aircraft_id", time_col).select(
        *departures.columns,
        "latest.maintenance_event_id",
        F.col(f"latest.{time_col}").alias("clearance_ts"),
        "latest.status",
        F.col("latest.status").eqNullSafe("CLEARED").alias("cleared"),
    )


def find_rotation_breaks(flights: DataFrame) -> DataFrame:
    """Find flights whose scheduled departure conflicts with the aircraft's previous leg.

    The previous leg is the latest one with a strictly earlier departure. It conflicts if it lands
    at a different airport (``elsewhere``) or after the scheduled departure (``still_flying``).
    """
    time_col = "scheduled_departure_ts"
    arrival_col = "scheduled_arrival_ts"
    departure_columns = ("flight_id", "aircraft_id", time_col, "origin_airport")
    legs = materialize(
        flights.select(*departure_columns, arrival_col, "destination_airport"), "legs"
    )
    shifted_departure = (F.col(time_col) + MICROSECOND).alias(time_col)
    previous_legs = legs.select(
        "aircraft_id",
        shifted_departure,
        arrival_col,
        "flight_id",
        "destination_airport",
    )

    previous_destination = F.col("latest.destination_airport")
    previous_arrival = F.col(f"latest.{arrival_col}")
    return (
        as_of_join(
            legs.select(*departure_columns), previous_legs, "aircraft_id", time_col
        )
        .select(
            *departure_columns,
            F.col("latest.flight_id").alias("previous_flight_id"),
            previous_destination.alias("previous_destination"),
            previous_arrival.alias("previous_arrival_ts"),
            F.coalesce(
                previous_destination != F.col("origin_airport"), F.lit(False)
            ).alias("elsewhere"),
            (previous_arrival > F.col(time_col)).alias("still_flying"),
        )
        .filter("elsewhere OR still_flying")
    )
