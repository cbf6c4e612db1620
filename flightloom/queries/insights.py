"""Punctuality, readiness and delay propagation analyses not covered by the dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightloom.feeds import (
    AIRCRAFT,
    ALERTS,
    CREW,
    EVENTS,
    FLIGHTS,
    MAINTENANCE,
    TURNAROUNDS,
)
from flightloom.operators import (
    crew,
    insights,
    patterns,
    periods,
    predictions,
    propagation,
)
from flightloom.queries.context import read_clean_feeds

TRAINING_CUT_OFF = date(2025, 10, 1)


def flight_operations_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flight with its gate, readiness, crew, alerts and maximum delay."""
    return insights.operations_board(read_clean_feeds(spark, data_dir))


def monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality per origin and month, counting each flight once."""
    read_clean = read_clean_feeds(spark, data_dir)
    flights = read_clean(
        FLIGHTS, "flight_id", "origin_airport", "scheduled_departure_ts"
    )
    return insights.monthly_punctuality(flights, read_clean(EVENTS))


def crew_duty_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly flights and duty hours per crew member, counting overlaps once."""
    return crew.monthly_duty_hours(read_clean_feeds(spark, data_dir)(CREW))


def crew_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duties that overlap an earlier duty of the same crew member."""
    return crew.find_double_bookings(read_clean_feeds(spark, data_dir)(CREW))


def alert_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alerts whose estimated delay exceeds their SLA threshold, by location and cause."""
    return insights.alert_sla_breaches(read_clean_feeds(spark, data_dir)(ALERTS))


def readiness_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delays of flights with at-risk and ready turnarounds, per origin."""
    read_clean = read_clean_feeds(spark, data_dir)
    flights = read_clean(FLIGHTS, "flight_id", "origin_airport")
    return insights.readiness_delay_impact(
        flights, read_clean(TURNAROUNDS), read_clean(EVENTS)
    )


def clearance_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each flight to its aircraft's latest maintenance decision before departure."""
    read_clean = read_clean_feeds(spark, data_dir)
    flights = read_clean(FLIGHTS, "flight_id", "aircraft_id", "scheduled_departure_ts")
    return insights.clearance_at_departure(flights, read_clean(MAINTENANCE))


def aircraft_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each aircraft's periods without maintenance clearance and the flights scheduled then."""
    read_clean = read_clean_feeds(spark, data_dir)
    flights = read_clean(FLIGHTS, "aircraft_id", "scheduled_departure_ts")
    return periods.find_downtime_periods(read_clean(MAINTENANCE), flights)


def disruption_patterns(
    spark: SparkSession, data_dir: str, min_share: float = 0.01, min_flights: int = 5
) -> DataFrame:
    """Mine frequent delay patterns across location, time, aircraft and unfinished ground work."""
    flights = patterns.build_flight_attributes(read_clean_feeds(spark, data_dir))
    return patterns.mine_frequent_patterns(flights, min_share, min_flights)


def aircraft_rotation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose aircraft is scheduled to be at another airport or still airborne."""
    return insights.find_rotation_breaks(read_clean_feeds(spark, data_dir)(FLIGHTS))


def delay_reason_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three delay reasons per origin, by number of delayed flights."""
    read_clean = read_clean_feeds(spark, data_dir)
    return insights.top_delay_reasons(
        read_clean(FLIGHTS, "flight_id", "origin_airport"), read_clean(EVENTS)
    )


def knock_on_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster delayed flights that propagate delay through shared aircraft or crew."""
    read_clean = read_clean_feeds(spark, data_dir)
    flights = read_clean(FLIGHTS, *propagation.LEG_COLUMNS)
    return propagation.find_knock_on_clusters(
        flights, read_clean(EVENTS), read_clean(CREW)
    )


def airport_disruption_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by the delay propagated to them across the route network."""
    read_clean = read_clean_feeds(spark, data_dir)
    flights = read_clean(FLIGHTS, "flight_id", "origin_airport", "destination_airport")
    return propagation.airport_disruption_rank(flights, read_clean(EVENTS))


def delay_risk_model(
    spark: SparkSession, data_dir: str, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Train a delay risk model on flights before the cut-off and score all later flights."""
    read_clean = read_clean_feeds(spark, data_dir)
    return predictions.predict_delay_risk(
        *map(read_clean, (FLIGHTS, EVENTS, TURNAROUNDS, AIRCRAFT)), cut_off
    )


def alert_severity_model(
    spark: SparkSession, data_dir: str, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Train a model on alerts before the cut-off and predict the severity of all other alerts."""
    return predictions.predict_alert_severity(
        read_clean_feeds(spark, data_dir)(ALERTS), cut_off
    )
