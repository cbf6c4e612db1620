"""KPI views and reports for the operations dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightloom.feeds import ALERTS, CREW, FLIGHTS, TURNAROUNDS
from flightloom.operators import crew, reports
from flightloom.operators.keys import add_surrogate_key
from flightloom.operators.kpis import compute_kpi, kpi_sources
from flightloom.operators.star import StarBuilder, build_natural_key_star
from flightloom.plans.dashboard import SOURCE_TABLES, overview_tiles, refresh_dashboard
from flightloom.plans.warehouse import Warehouse
from flightloom.queries.context import read_clean_feeds, materialize_star
from flightloom.schema import (
    CLEARANCES,
    DIM_AIRCRAFT,
    DIM_CREW,
    DIM_FLIGHT,
    DISRUPTIONS,
    OPERATIONS,
)
from flightloom.sources.tables import LEXICON, read_table


def _build_kpi_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Materialize a KPI's curated source tables, then register and return it as a temp view."""
    compute_kpi(
        name, materialize_star(spark, data_dir, *kpi_sources(name))
    ).createOrReplaceTempView(name)
    return spark.table(name)


def _materialize_disruptions_and_flights(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    read_star = build_natural_key_star(read_clean_feeds(spark, data_dir))
    return read_star(DISRUPTIONS.name), read_star(DIM_FLIGHT.name)


def _flight_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flight_delays(*_materialize_disruptions_and_flights(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all 18 dashboard result sets from a single build and return the overview tiles."""
    dashboard = refresh_dashboard(
        Warehouse.scratch(spark).dashboard(),
        materialize_star(spark, data_dir, *SOURCE_TABLES),
        read_clean_feeds(spark, data_dir),
        read_table(spark, data_dir, LEXICON),
    )
    return overview_tiles(dashboard)


def kpi_on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of disruption facts with a delay of at most 15 minutes."""
    return _build_kpi_view(spark, data_dir, "kpi_on_time_performance")


def kpi_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed disruption facts per origin airport, in descending order."""
    return _build_kpi_view(spark, data_dir, "kpi_airport_delay")


def kpi_crew_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crew assignment facts per crew member, in descending order."""
    return _build_kpi_view(spark, data_dir, "kpi_crew_utilization")


def kpi_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and cleared maintenance facts per aircraft."""
    return _build_kpi_view(spark, data_dir, "kpi_maintenance")


def kpi_flight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight operations per calendar day, ordered by date."""
    return _build_kpi_view(spark, data_dir, "kpi_flight_trend")


def crew_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct flights per crew key in the crew assignment fact."""
    read_clean = read_clean_feeds(spark, data_dir)
    crew_keys = add_surrogate_key(read_clean(CREW, DIM_CREW.natural_id), DIM_CREW.key)
    return crew.distinct_flights(
        read_clean(CREW), read_clean(FLIGHTS, "flight_id"), crew_keys
    )


def flight_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnaround readiness logged for each flight operation."""
    read_clean = read_clean_feeds(spark, data_dir)
    operations = StarBuilder(spark, read_clean, [OPERATIONS.name]).facts(OPERATIONS)
    return reports.flight_readiness(operations, read_clean(TURNAROUNDS))


def average_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delay across all disruption facts."""
    return reports.average_delay(_flight_delays(spark, data_dir))


def impacted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights with at least one disruption fact."""
    return reports.impacted_flights(_flight_delays(spark, data_dir))


def approx_impacted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disruption facts and impacted flights, per origin and overall."""
    return reports.impacted_flights_by_origin(_flight_delays(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile delay per origin."""
    return reports.delay_percentiles(
        *_materialize_disruptions_and_flights(spark, data_dir)
    )


def readiness_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean turnarounds with an at-risk status."""
    return reports.readiness_breaches(read_clean_feeds(spark, data_dir)(TURNAROUNDS))


def alerts_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean alerts by severity."""
    return reports.alerts_by_severity(read_clean_feeds(spark, data_dir)(ALERTS))


def route_delay_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten routes with the highest mean delay."""
    return reports.slowest_routes(_flight_delays(spark, data_dir))


def airport_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disruption facts per origin, including those with no delay."""
    return reports.airport_disruptions(_flight_delays(spark, data_dir))


def aircraft_type_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delay per aircraft type."""
    read_star = build_natural_key_star(read_clean_feeds(spark, data_dir))
    delays = _flight_delays(spark, data_dir)
    return reports.aircraft_type_delay(
        delays, read_star(OPERATIONS.name), read_star(DIM_AIRCRAFT.name)
    )


def turnaround_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and ready turnarounds per airport."""
    return reports.turnaround_efficiency(read_clean_feeds(spark, data_dir)(TURNAROUNDS))


def high_risk_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 disruption facts with the longest delays above 30 minutes."""
    return reports.high_risk_flights(
        *_materialize_disruptions_and_flights(spark, data_dir)
    )


def repeated_disruption_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origin-destination pairs with more than two disruption facts."""
    return reports.repeated_disruption_routes(_flight_delays(spark, data_dir))


def aircraft_readiness_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report uncleared maintenance facts per aircraft."""
    read_star = build_natural_key_star(read_clean_feeds(spark, data_dir))
    return reports.aircraft_readiness_issues(
        read_star(CLEARANCES.name), read_star(DIM_AIRCRAFT.name)
    )
