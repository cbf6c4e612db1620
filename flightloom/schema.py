"""Warehouse schema: five dimensions, four fact tables and four live tables built from the feeds.

``operators.star`` builds the star schema's rows and ``plans.curated`` writes them. The live tables
are maintained by ``streaming.monitors``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from flightloom.feeds import (
    AIRCRAFT,
    CREW,
    EVENTS,
    FLIGHTS,
    MAINTENANCE,
    TIMESTAMP,
    Feed,
    Field,
)

LAYERS = ("raw", "stg", "curated")
AUDIT_TABLE = "flight_audit"
SCHEDULE_HISTORY = "flight_schedule_history"


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row and one surrogate ``key`` per clean feed row."""

    name: str
    feed: Feed
    key: str
    natural_id: str
    attributes: tuple[str, ...]

    @property
    def feed_columns(self) -> tuple[str, ...]:
        return (self.natural_id, *self.attributes)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.feed_columns)


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per clean feed row and combination of matching dimension rows.

    It references dimensions by surrogate key and never stores their natural keys.
    """

    name: str
    feed: Feed
    dimensions: tuple[Dimension, ...]
    values: tuple[Field, ...]
    cluster_by: str | None = None

    @property
    def fields(self) -> tuple[Field, ...]:
        return (
            *(Field(dimension.key, "bigint") for dimension in self.dimensions),
            *self.values,
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def natural_ids(self) -> list[str]:
        return [dimension.natural_id for dimension in self.dimensions]

    @property
    def unkeyed_columns(self) -> list[str]:
        """The fact's columns before the surrogate key lookup."""
        return [*self.natural_ids, *(field.name for field in self.values)]

    @property
    def feed_columns(self) -> list[str]:
        """The source feed columns used to build the fact."""
        return [
            column for column in self.unkeyed_columns if column in self.feed.columns
        ]


@dataclass(frozen=True)
class Calendar:
    """The date range of ``dim_date``. Flights departing outside it get no operation fact row."""

    start: date = date(2024, 1, 1)
    days: int = 1000


DEFAULT_CALENDAR = Calendar()

DIM_FLIGHT = Dimension(
    "dim_flight",
    FLIGHTS,
    key="flight_key",
    natural_id="flight_id",
    attributes=("flight_number", "origin_airport", "destination_airport", "route_code"),
)

DIM_AIRCRAFT = Dimension(
    "dim_aircraft",
    AIRCRAFT,
    key="aircraft_key",
    natural_id="aircraft_id",
    attributes=("aircraft_type", "fleet_group", "seating_capacity", "base_airport"),
)

# The grain is one row per assignment, not per crew member.
DIM_CREW = Dimension(
    "dim_crew",
    CREW,
    key="crew_key",
    natural_id="crew_id",
    attributes=("crew_role", "base_airport", "certification_type"),
)

DIM_AIRPORT = "dim_airport"
DIM_DATE = "dim_date"

OPERATIONS = Fact(
    "fact_flight_operation",
    FLIGHTS,
    dimensions=(DIM_FLIGHT, DIM_AIRCRAFT),
    values=(
        Field("date_key", "bigint"),
        Field("scheduled_departure_ts", TIMESTAMP),
        Field("scheduled_arrival_ts", TIMESTAMP),
    ),
    cluster_by="date_key",
)

# Each assignment joins to all keys of its crew member, so n assignments, m of them on known
# flights, fan out to m * n rows by definition. Reports count these rows without materializing them.
ASSIGNMENTS = Fact(
    "fact_crew_assignment",
    CREW,
    dimensions=(DIM_FLIGHT, DIM_CREW),
    values=(Field("duty_start_ts", TIMESTAMP), Field("duty_end_ts", TIMESTAMP)),
)

# The grain is one row per event and tag, including events with no delay. A null delay becomes 0.
DISRUPTIONS = Fact(
    "fact_disruption_event",
    EVENTS,
    dimensions=(DIM_FLIGHT,),
    values=(
        Field("event_id"),
        Field("event_ts", TIMESTAMP),
        Field("event_type"),
        Field("delay_minutes", "bigint"),
    ),
    cluster_by="flight_key",
)

CLEARANCES = Fact(
    "fact_maintenance_clearance",
    MAINTENANCE,
    dimensions=(DIM_AIRCRAFT,),
    values=(Field("clearance_ts", TIMESTAMP), Field("status")),
)

KEYED_DIMENSIONS = {table.name: table for table in (DIM_FLIGHT, DIM_AIRCRAFT, DIM_CREW)}
FACTS = {
    table.name: table for table in (OPERATIONS, ASSIGNMENTS, DISRUPTIONS, CLEARANCES)
}
STAR_TABLES = (*KEYED_DIMENSIONS, DIM_AIRPORT, DIM_DATE, *FACTS)

# Stored with the star schema but never published: clean flights with their surrogate keys (the
# merge target for refreshes), and crew fact counts per crew member, keyed by that member's keys.
KEYED_FLIGHTS = "keyed_flights"
CREW_FACT_COUNTS = "crew_fact_counts"

CURATED_TABLES = (*STAR_TABLES, KEYED_FLIGHTS, CREW_FACT_COUNTS)

# Maintained only by refreshes: the flight ids whose version or operations changed in each refresh,
# and the airports referenced by gates and turnarounds.
CHANGED_FLIGHTS = "changed_flights"
GROUND_AIRPORTS = "ground_airports"

FLIGHT_STATUS = "flight_status"
HOURLY_DELAYS = "hourly_delays"
ORIGIN_PUNCTUALITY = "origin_punctuality"
ALERT_CONFIRMATIONS = "alert_confirmations"

LIVE_TABLES = {
    FLIGHT_STATUS: (
        "flight_id string, event_id string, event_ts timestamp_ntz, status_code string, "
        "delay_minutes bigint, max_delay bigint"
    ),
    HOURLY_DELAYS: (
        "airport_code string, hour_start timestamp_ntz, event_count bigint, "
        "delayed_events bigint, max_delay bigint"
    ),
    ORIGIN_PUNCTUALITY: (
        "origin_airport string, total_flights bigint, delayed_flights bigint, "
        "on_time_percentage double"
    ),
    ALERT_CONFIRMATIONS: (
        "alert_id string, flight_id string, alert_ts timestamp_ntz, confirmed boolean, "
        "first_delay_ts timestamp_ntz, max_delay bigint"
    ),
}
