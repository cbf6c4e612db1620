"""Schemas, validation rules and text normalisation for the eight operational feeds.

A single definition per feed drives file loading, batch cleansing, reject views and streaming, which
keeps them consistent. Rules are SQL strings because catalog views need them in that form.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

TIMESTAMP = "timestamp_ntz"

# SQL templates that normalise string columns during cleansing.
IDENTITY = "{}"
TRIM = "trim({})"
UPPER = "upper({})"
TRIM_UPPER = "trim(upper({}))"


@dataclass(frozen=True)
class Field:
    """A feed column. ``width`` is its maximum number of characters or digits in source files."""

    name: str
    type: str = "string"
    width: int | None = None
    clean: str = IDENTITY
    flat_name: str | None = None
    members: tuple[str, ...] = ()
    repeated: bool = False

    @property
    def ddl(self) -> str:
        if self.members:
            members = ", ".join(f"{member}: {self.type}" for member in self.members)
            return f"{self.name} struct<{members}>"
        return (
            f"{self.name} array<{self.type}>"
            if self.repeated
            else f"{self.name} {self.type}"
        )

    @property
    def flat(self) -> dict[str, str]:
        """Mapping of this field's flattened column names to their SQL expressions."""
        if self.members:
            return {member: f"{self.name}.{member}" for member in self.members}
        expr = f"explode({self.name})" if self.repeated else self.name
        return {self.flat_name or self.name: expr}


@dataclass(frozen=True)
class ValidationRule:
    """A SQL predicate on raw values, with the rejection reason reported when it is false.

    A row is clean if all rules are true and rejected if any is false. Comparisons with null
    evaluate to null, so a row with a null in a compared column can end up in neither set.
    """

    reason: str
    holds: str


def _not_null_rules(*columns: str) -> tuple[ValidationRule, ...]:
    return tuple(
        ValidationRule(f"missing_{column}", f"{column} IS NOT NULL")
        for column in columns
    )


@dataclass(frozen=True)
class Feed:
    """A source feed definition. ``table`` names both its raw table and its delivery folder."""

    name: str
    table: str
    fields: tuple[Field, ...]
    rules: tuple[ValidationRule, ...]

    @property
    def schema(self) -> str:
        return ", ".join(field.ddl for field in self.fields)

    @property
    def columns(self) -> list[str]:
        """Column names after flattening."""
        return [name for field in self.fields for name in field.flat]

    @property
    def flat_schema(self) -> str:
        return ", ".join(
            f"{name} {field.type}" for field in self.fields for name in field.flat
        )

    @property
    def clean_table(self) -> str:
        return f"clean_{self.name}"

    @property
    def reject_view(self) -> str:
        return f"rejected_{self.name}"

    @property
    def flattening(self) -> list[str]:
        """Select expressions that flatten the structs and explode the arrays of a raw row."""
        return [
            f"{sql} AS {name}"
            for field in self.fields
            for name, sql in field.flat.items()
        ]

    def normalisation(self, columns: Sequence[str]) -> list[str]:
        """Return select expressions that normalise the given flattened columns."""
        templates = {name: field.clean for field in self.fields for name in field.flat}
        return [
            f"{templates.get(name, IDENTITY).format(name)} AS {name}"
            for name in columns
        ]

    def conditions(self, current_year: int | None = None) -> dict[str, str]:
        """Return SQL predicates keyed by reason. ``current_year`` defaults to the query's year."""
        year = "year(current_date())" if current_year is None else int(current_year)
        return {
            rule.reason: f"({rule.holds.format(current_year=year)})"
            for rule in self.rules
        }

    def validity(self, current_year: int | None = None) -> str:
        """Combine all validation rules into a single SQL predicate."""
        return f"({' AND '.join(self.conditions(current_year).values())})"


AIRCRAFT = Feed(
    "aircraft",
    "aircraft_master",
    (
        Field("aircraft_id", width=20, clean=TRIM_UPPER),
        Field("tail_number", width=20, clean=TRIM),
        Field("aircraft_type", width=100, clean=TRIM),
        Field("fleet_group", width=50, clean=TRIM),
        Field("seating_capacity", "int", width=5),
        Field("maintenance_status", width=50, clean=TRIM_UPPER),
        Field("base_airport", width=10, clean=TRIM_UPPER),
        Field("manufacture_year", "int", width=4),
    ),
    (
        *_not_null_rules("aircraft_id", "maintenance_status"),
        ValidationRule("too_new", "manufacture_year < {current_year}"),
    ),
)

FLIGHTS = Feed(
    "flights",
    "flights_scheduled",
    (
        Field("flight_id", width=20, clean=TRIM_UPPER),
        Field("flight_number", width=20, clean=TRIM),
        Field("origin_airport", width=10, clean=TRIM_UPPER),
        Field("destination_airport", width=10, clean=TRIM_UPPER),
        Field("route_code", width=30, clean=TRIM),
        Field("aircraft_id", width=20, clean=TRIM_UPPER),
        Field("scheduled_departure_ts", TIMESTAMP),
        Field("scheduled_arrival_ts", TIMESTAMP),
        Field("service_type", width=30, clean=TRIM_UPPER),
        Field("scheduled_status", width=30, clean=TRIM_UPPER),
    ),
    (
        *_not_null_rules("flight_id", "aircraft_id"),
        ValidationRule("time_order", "scheduled_departure_ts < scheduled_arrival_ts"),
    ),
)

CREW = Feed(
    "crew",
    "crew_assignments",
    (
        Field("assignment_id", width=20, clean=TRIM_UPPER),
        Field("flight_id", width=20, clean=TRIM_UPPER),
        Field("crew_id", width=20, clean=TRIM_UPPER),
        Field("crew_role", width=50, clean=TRIM_UPPER),
        Field("base_airport", width=10, clean=TRIM_UPPER),
        Field("certification_type", width=100, clean=TRIM),
        Field("duty_start_ts", TIMESTAMP),
        Field("duty_end_ts", TIMESTAMP),
        Field("assignment_status", width=30, clean=TRIM_UPPER),
    ),
    (
        *_not_null_rules("assignment_id", "flight_id", "crew_role"),
        ValidationRule("time_order", "duty_start_ts < duty_end_ts"),
    ),
)

GATES = Feed(
    "gates",
    "gate_allocations",
    (
        Field("gate_allocation_id"),
        Field("flight_id"),
        Field("airport_code", clean=UPPER),
        Field("gate_number"),
        Field("terminal"),
        Field("allocation_status", clean=UPPER),
        Field("allocation_ts", TIMESTAMP),
    ),
    (
        *_not_null_rules("gate_allocation_id", "flight_id"),
        ValidationRule("bad_prefix", "startswith(flight_id, 'FL')"),
        ValidationRule("bad_status", "allocation_status IN ('ALLOCATED', 'CHANGED')"),
    ),
)

TURNAROUNDS = Feed(
    "turnarounds",
    "turnaround_logs",
    (
        Field("turnaround_id"),
        Field("flight_id"),
        Field("airport_code", clean=UPPER),
        Field("turnaround_start_ts", TIMESTAMP),
        Field("turnaround_end_ts", TIMESTAMP),
        Field("fueling_complete_flag", clean=UPPER),
        Field("catering_complete_flag", clean=UPPER),
        Field("cleaning_complete_flag", clean=UPPER),
        Field("baggage_load_complete_flag", clean=UPPER),
        Field("readiness_status", clean=UPPER),
    ),
    (
        *_not_null_rules("turnaround_id", "flight_id"),
        ValidationRule("time_order", "turnaround_start_ts < turnaround_end_ts"),
        ValidationRule("bad_status", "readiness_status IN ('READY', 'AT_RISK')"),
    ),
)

MAINTENANCE = Feed(
    "maintenance",
    "maintenance_clearances",
    (
        Field("maintenance_event_id"),
        Field("aircraft_id"),
        Field("clearance_ts", TIMESTAMP),
        Field("status", clean=UPPER),
        Field("issue_category", clean=UPPER),
        Field("release_flag"),
        Field("station_code", clean=UPPER),
    ),
    _not_null_rules("maintenance_event_id", "aircraft_id"),
)

EVENTS = Feed(
    "events",
    "flight_status_events",
    (
        Field("event_id"),
        Field("flight_id"),
        Field("event_ts", TIMESTAMP),
        Field("event_type", clean=UPPER),
        Field("status_code", clean=UPPER),
        Field("delay_reason", clean=UPPER),
        Field("delay_minutes", "bigint"),
        Field("airport_code"),
        Field("ops_context", members=("gate", "terminal", "source_system")),
        Field("tags", repeated=True),
    ),
    (
        *_not_null_rules("event_id", "flight_id"),
        ValidationRule("bad_status", "status_code != 'UNKNOWN_STATUS'"),
    ),
)

ALERTS = Feed(
    "alerts",
    "disruption_alerts",
    (
        Field("alert_id"),
        Field("flight_id"),
        Field("alert_ts", TIMESTAMP),
        Field("alert_type", clean=UPPER),
        Field("severity", clean=UPPER),
        Field("impacted_airport"),
        Field("sla_threshold_min", "bigint", flat_name="sla_threshold"),
        Field("current_delay_estimate_min", "bigint", flat_name="delay_estimate"),
        Field("recommendation"),
    ),
    _not_null_rules("alert_id", "flight_id", "impacted_airport"),
)

CSV_FEEDS = (AIRCRAFT, FLIGHTS, CREW, GATES, TURNAROUNDS, MAINTENANCE)
JSON_FEEDS = (EVENTS, ALERTS)
FEEDS = CSV_FEEDS + JSON_FEEDS
