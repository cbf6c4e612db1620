"""Operations dashboard reports built from star schema tables and cleansed feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.punctuality import (
    HIGH_RISK_THRESHOLD_MINUTES,
    ON_TIME_PERCENTAGE,
    is_delayed,
)
from flightloom.operators.frames import placeholder_rows, sum_columns, union_all
from flightloom.operators.skew import many_to_many_join, salted_join
from flightloom.operators.star import with_flight_id
from flightloom.sources.scratch import materialize

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

PERCENTILE_ACCURACY = 1_000
"""Accuracy for ``percentile_approx``. The relative rank error is at most 1 / accuracy."""


def _mean_delay() -> Column:
    return (F.sum("delay_total") / F.sum("event_rows")).alias("avg_delay")


def flight_delays(disruptions: DataFrame, dim_flight: DataFrame) -> DataFrame:
    """Return one row per disrupted flight with its airports, event counts and total delay.

    Most delay reports re-aggregate this result, so the largest table is scanned once and its raw
    rows are never shuffled.
    """
    per_flight = disruptions.groupBy("flight_key").agg(
        F.count("*").alias("event_rows"),
        F.count_if(is_delayed()).alias("delayed_rows"),
        F.sum(F.col("delay_minutes").cast("double")).alias("delay_total"),
    )
    airports = dim_flight.select("flight_key", "origin_airport", "destination_airport")
    return per_flight.join(airports, "flight_key")


def on_time_performance(delays: DataFrame) -> DataFrame:
    """Compute the ``kpi_on_time_performance`` view without rescanning the fact table."""
    (total,) = sum_columns("event_rows")
    totals = delays.agg(
        total.alias("total_flights"), F.sum("delayed_rows").alias("delayed_flights")
    )
    return totals.withColumn("on_time_percentage", F.expr(ON_TIME_PERCENTAGE))


def airport_delay(delays: DataFrame) -> DataFrame:
    """Compute the rows of the ``kpi_airport_delay`` view without rescanning the fact table."""
    delayed_count = F.sum("delayed_rows").alias("delayed_flights")
    return (
        delays.filter("delayed_rows > 0").groupBy("origin_airport").agg(delayed_count)
    )


def average_delay(delays: DataFrame) -> DataFrame:
    """Return the mean delay across all disruption facts, including zero and negative delays."""
    return delays.agg(_mean_delay())


def impacted_flights(delays: DataFrame) -> DataFrame:
    """Count flights with at least one disruption fact, whether or not they were delayed."""
    return delays.agg(F.count("*").alias("impacted_flights"))


def impacted_flights_by_origin(delays: DataFrame) -> DataFrame:
    """Count disruptions and impacted flights per origin (scope ``AIRPORT``) and overall (``ALL``).

    ``delays`` already has one row per flight, so an exact count is cheaper than an approximate one.
    """
    rollup_counts = delays.rollup("origin_airport").agg(
        F.when(F.grouping("origin_airport") == 1, "ALL")
        .otherwise("AIRPORT")
        .alias("scope"),
        F.sum("event_rows").alias("event_rows"),
        F.count("*").alias("impacted_flights"),
    )
    total_placeholder = placeholder_rows(delays.sparkSession, "scope", ["ALL"])
    return (
        union_all([rollup_counts, total_placeholder])
        .groupBy("scope", "origin_airport")
        .agg(*sum_columns("event_rows", "impacted_flights"))
    )


def slowest_routes(delays: DataFrame, top_n: int = 10) -> DataFrame:
    """The routes with the highest mean delay. Flights that lack an airport form the null route."""
    route = F.concat("origin_airport", F.lit("-"), "destination_airport")
    return (
        delays.groupBy(route.alias("route"))
        .agg(_mean_delay())
        .orderBy(F.desc("avg_delay"), F.asc_nulls_last("route"))
        .limit(top_n)
    )


def airport_disruptions(delays: DataFrame) -> DataFrame:
    """Count disruption facts per origin airport, with no delay threshold."""
    return delays.groupBy("origin_airport").agg(
        F.sum("event_rows").alias("disruptions")
    )


def repeated_disruption_routes(delays: DataFrame, threshold: int = 2) -> DataFrame:
    """Return origin-destination pairs with more than ``threshold`` disruption facts."""
    return (
        delays.groupBy("origin_airport", "destination_airport")
        .agg(F.sum("event_rows").alias("disruptions"))
        .filter(F.col("disruptions") > threshold)
    )


def aircraft_type_delay(
    delays: DataFrame, operations: DataFrame, dim_aircraft: DataFrame
) -> DataFrame:
    """Return the mean delay per aircraft type, counting each fact once per matching operation."""
    measures = ("delay_total", "event_rows")
    operation_delays = delays.join(operations, "flight_key")
    per_aircraft = operation_delays.groupBy("aircraft_key").agg(*sum_columns(*measures))
    multiplicity = F.count("*").cast("double").alias("copies")
    aircraft_counts = dim_aircraft.groupBy("aircraft_key", "aircraft_type").agg(
        multiplicity
    )
    return (
        aircraft_counts.join(per_aircraft, "aircraft_key")
        .withColumns(
            {measure: F.col(measure) * F.col("copies") for measure in measures}
        )
        .groupBy("aircraft_type")
        .agg(_mean_delay())
    )


def high_risk_flights(
    disruptions: DataFrame,
    dim_flight: DataFrame,
    top_n: int = 20,
    threshold_minutes: int = HIGH_RISK_THRESHOLD_MINUTES,
) -> DataFrame:
    """Return the facts with the longest delays above ``threshold_minutes``, keeping duplicates."""
    high_risk = disruptions.filter(F.col("delay_minutes") > threshold_minutes)
    return (
        with_flight_id(
            high_risk.select("flight_key", "delay_minutes", "event_type"), dim_flight
        )
        .select("flight_id", "delay_minutes", "event_type")
        .orderBy(F.desc("delay_minutes"), "flight_id", F.asc_nulls_last("event_type"))
        .limit(top_n)
    )


def delay_percentiles(disruptions: DataFrame, dim_flight: DataFrame) -> DataFrame:
    """Estimate delay percentiles per origin airport using a mergeable, bounded-size sketch."""
    delays_with_origin = salted_join(
        disruptions.select("flight_key", "delay_minutes"),
        dim_flight.select("flight_key", "origin_airport"),
        "flight_key",
    )
    estimates = F.percentile_approx(
        "delay_minutes", [*PERCENTILES.values()], PERCENTILE_ACCURACY
    )
    return delays_with_origin.groupBy("origin_airport").agg(
        F.count("*").alias("event_rows"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def aircraft_readiness_issues(
    clearances: DataFrame, dim_aircraft: DataFrame
) -> DataFrame:
    """Count maintenance facts per aircraft whose status is neither ``CLEARED`` nor null."""
    issues = clearances.filter("status != 'CLEARED'").groupBy("aircraft_key").count()
    aircraft_counts = dim_aircraft.groupBy("aircraft_key", "aircraft_id").agg(
        F.count("*").alias("copies")
    )
    return (
        aircraft_counts.join(issues, "aircraft_key")
        .groupBy("aircraft_id")
        .agg(F.sum(F.col("count") * F.col("copies")).alias("issues"))
    )


def flight_readiness(operations: DataFrame, turnarounds: DataFrame) -> DataFrame:
    """Return each turnaround's readiness status once per operation with the same ``flight_id``."""
    statuses = turnarounds.select("flight_id", "readiness_status")
    operation_keys = materialize(
        operations.select("flight_key", "flight_id"), "operations"
    )
    return many_to_many_join(statuses, operation_keys, "flight_id").select(
        *operation_keys.columns, "readiness_status"
    )


def readiness_breaches(turnarounds: DataFrame) -> DataFrame:
    """Count turnarounds with status ``AT_RISK``."""
    return turnarounds.filter("readiness_status = 'AT_RISK'").agg(
        F.count("*").alias("breaches")
    )


def turnaround_efficiency(turnarounds: DataFrame) -> DataFrame:
    """Count total and ``READY`` turnarounds per airport."""
    return turnarounds.groupBy("airport_code").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("readiness_status") == "READY").alias("ready"),
    )


def alerts_by_severity(alerts: DataFrame) -> DataFrame:
    """Count alerts per severity. Alerts without a severity are grouped under null."""
    return alerts.groupBy("severity").agg(F.count("*").alias("cnt"))
