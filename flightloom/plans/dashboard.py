"""Build the eighteen result sets for the operations dashboard."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from flightloom.feeds import ALERTS, TURNAROUNDS
from flightloom.operators import narratives, reports
from flightloom.operators.cleanse import CleanFeedProvider
from flightloom.operators.crew import DEFAULT_TOP_CREW
from flightloom.operators.frames import combine_single_rows
from flightloom.operators.kpis import KPI_VIEWS, compute_kpi, kpi_sources
from flightloom.operators.masking import (
    ENGINEER_ROLE,
    READABLE_LAYERS,
    mask_star_schema,
)
from flightloom.schema import (
    CLEARANCES,
    DIM_AIRCRAFT,
    DIM_FLIGHT,
    DISRUPTIONS,
    OPERATIONS,
)
from flightloom.session import concurrently
from flightloom.sources.scratch import job_scratch, materialize
from flightloom.sources.store import Snapshot, Store
from flightloom.sources.tables import TableReader

SOURCE_TABLES = tuple(
    sorted({table for view in KPI_VIEWS for table in kpi_sources(view)})
)
"""The curated tables that the dashboard reads."""

_ResultSets = dict[str, Callable[[], DataFrame]]
"""Maps each result set to its builder. Builders are deferred because some trigger Spark jobs."""


def _staging_results(read_clean: CleanFeedProvider) -> _ResultSets:
    return {
        "readiness_breaches": lambda: reports.readiness_breaches(
            read_clean(TURNAROUNDS)
        ),
        "alerts_by_severity": lambda: reports.alerts_by_severity(read_clean(ALERTS)),
        "turnaround_efficiency": lambda: reports.turnaround_efficiency(
            read_clean(TURNAROUNDS)
        ),
    }


def _curated_results(read_table: TableReader, lexicon: DataFrame) -> _ResultSets:
    flights = read_table(DIM_FLIGHT.name)
    aircraft = read_table(DIM_AIRCRAFT.name)
    events = read_table(DISRUPTIONS.name)
    operations = read_table(OPERATIONS.name)
    delays = materialize(reports.flight_delays(events, flights), "flight-delays")
    return {
        "delay_summaries": lambda: narratives.delay_summaries(events, flights),
        "event_type_sentiment": lambda: narratives.event_type_sentiment(
            events, lexicon
        ),
        "kpi_on_time_performance": lambda: reports.on_time_performance(delays),
        "kpi_airport_delay": lambda: reports.airport_delay(delays),
        "kpi_crew_utilization": lambda: compute_kpi(
            "kpi_crew_utilization", read_table
        ).limit(DEFAULT_TOP_CREW),
        "kpi_maintenance": lambda: compute_kpi("kpi_maintenance", read_table),
        "kpi_flight_trend": lambda: compute_kpi("kpi_flight_trend", read_table),
        "average_delay": lambda: reports.average_delay(delays),
        "impacted_flights": lambda: reports.impacted_flights(delays),
        "route_delay_top": lambda: reports.slowest_routes(delays),
        "airport_disruptions": lambda: reports.airport_disruptions(delays),
        "aircraft_type_delay": lambda: reports.aircraft_type_delay(
            delays, operations, aircraft
        ),
        "high_risk_flights": lambda: reports.high_risk_flights(events, flights),
        "repeated_disruption_routes": lambda: reports.repeated_disruption_routes(
            delays
        ),
        "aircraft_readiness_issues": lambda: reports.aircraft_readiness_issues(
            read_table(CLEARANCES.name), aircraft
        ),
    }


def refresh_dashboard(
    target: Store,
    read_table: TableReader,
    read_clean: CleanFeedProvider,
    lexicon: DataFrame,
    role: str = ENGINEER_ROLE,
) -> Snapshot:
    """Replace all result sets in one atomic commit, so readers never see a mix of two builds.

    Results are restricted by ``role``: staging results require access to the staging layer, and
    crew ids are masked unless the role is trusted.
    """
    with job_scratch(target.spark), target.commit() as commit:
        builders = _curated_results(mask_star_schema(read_table, role), lexicon)
        if "stg" in READABLE_LAYERS[role]:
            builders |= _staging_results(read_clean)
        concurrently(
            target.spark, lambda name: commit.replace(name, builders[name]()), builders
        )
    return target.snapshot()


def overview_tiles(dashboard: Snapshot) -> DataFrame:
    """Return the dashboard's headline metrics as one row, omitting those its role cannot access."""
    on_time_performance = dashboard.read("kpi_on_time_performance").selectExpr(
        "total_flights", "coalesce(delayed_flights, 0) AS delayed_flights"
    )
    metric_tables = ("average_delay", "impacted_flights", "readiness_breaches")
    return combine_single_rows(
        on_time_performance,
        *(dashboard.read(n) for n in metric_tables if n in dashboard),
    )
