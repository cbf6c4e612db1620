"""Crew workload metrics.

The crew fact table has m * n rows for a crew member with n assignments, m of them flown. This module
never reads or builds those rows, so its cost stays linear even if assignments are skewed to one id.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.functions.clock import MICROSECOND, month_start
from flightloom.operators.frames import union_all
from flightloom.operators.masking import TRUSTED_ROLES, mask_column, replicate_per_role
from flightloom.operators.skew import salted_join
from flightloom.operators.timeline import with_covered_time, with_running_aggregates

DEFAULT_TOP_CREW = 20


def _select_duties(crew: DataFrame) -> DataFrame:
    return crew.select("crew_id", "flight_id").dropna(subset="crew_id")


def _flights_per_crew_member(duties: DataFrame, flights: DataFrame) -> DataFrame:
    """Count ``duties`` and matching ``flights`` for each crew member with at least one match."""
    flight_counts = flights.groupBy("flight_id").agg(F.count("*").alias("flights"))
    return (
        salted_join(duties, flight_counts, "flight_id", "left")
        .groupBy("crew_id")
        .agg(F.count("*").alias("duties"), F.sum("flights").alias("flights"))
        .filter("flights > 0")
    )


def flights_handled(crew: DataFrame, flights: DataFrame) -> DataFrame:
    """Count crew fact rows per crew member, omitting those with none."""
    crew_counts = _flights_per_crew_member(_select_duties(crew), flights)
    return crew_counts.select(
        "crew_id", (F.col("duties") * F.col("flights")).alias("flights_handled")
    )


def crew_fact_counts(
    crew: DataFrame, flights: DataFrame, dim_crew: DataFrame
) -> DataFrame:
    """Key ``flights_handled`` by each member's lowest ``crew_key`` to avoid exposing crew ids."""
    min_keys = dim_crew.groupBy("crew_id").agg(F.min("crew_key").alias("crew_key"))
    counts = flights_handled(crew, flights).join(min_keys, "crew_id")
    return counts.select("crew_key", F.col("flights_handled").alias("fact_rows"))


def distinct_flights(
    crew: DataFrame, flights: DataFrame, dim_crew: DataFrame
) -> DataFrame:
    """Count the crew fact's distinct flights per ``crew_key``. A member's keys all get the same count."""
    crew_counts = _flights_per_crew_member(_select_duties(crew).distinct(), flights)
    flight_counts = crew_counts.select(
        "crew_id", F.col("flights").alias("distinct_flights")
    )
    keys = dim_crew.select("crew_key", "crew_id")
    return salted_join(keys, flight_counts, "crew_id").select(
        *keys.columns, "distinct_flights"
    )


def busiest_crew(
    flight_counts: DataFrame, roles: Sequence[str], top_n: int = DEFAULT_TOP_CREW
) -> DataFrame:
    """Return the ``top_n`` crew members by ``flights_handled`` for each access role.

    Masking is applied before grouping, so an untrusted role gets a single total and no individual
    data. Roles with the same access level share one ranking.
    """

    def rank_for_roles(role_group: list[str]) -> DataFrame:
        top_crew = (
            mask_column(flight_counts, role_group[0])
            .groupBy("crew_id")
            .agg(F.sum("flights_handled").alias("flights_handled"))
            .orderBy(F.desc("flights_handled"), "crew_id")
            .limit(top_n)
        )
        return replicate_per_role(top_crew, role_group)

    trusted = [role for role in roles if role in TRUSTED_ROLES]
    untrusted = [role for role in roles if role not in TRUSTED_ROLES]
    return union_all(
        rank_for_roles(role_group) for role_group in (trusted, untrusted) if role_group
    )


def monthly_duty_hours(crew: DataFrame) -> DataFrame:
    """Compute monthly flights and duty hours per crew member, counting overlapping time once.

    Each duty is attributed entirely to the month it starts in.
    """
    keys = ["crew_id", "month"]
    start = "duty_start_ts"
    end = "duty_end_ts"
    duties = crew.dropna(subset="crew_id").select(
        "crew_id", month_start(F.col(start)).alias("month"), "flight_id", start, end
    )
    return (
        with_covered_time(duties, keys, start, end)
        .groupBy(*keys)
        .agg(
            F.count_distinct("flight_id").alias("flights"),
            (F.sum("covered") / (timedelta(hours=1) // MICROSECOND)).alias(
                "duty_hours"
            ),
        )
    )


def find_double_bookings(crew: DataFrame) -> DataFrame:
    """Find duties that start before ``busy_until``, the latest end of the member's earlier duties."""
    start, end = "duty_start_ts", "duty_end_ts"
    columns = ["assignment_id", "crew_id", "flight_id", start, end]
    duties = crew.dropna(subset="crew_id").select(*columns)
    intervals = duties.groupBy("crew_id", start).agg(F.max(end).alias("end"))
    overlaps = (
        with_running_aggregates(
            intervals, ["crew_id"], start, {"end": F.max}, include_current=False
        )
        .filter(F.col("running_end") > F.col(start))
        .select("crew_id", start, F.col("running_end").alias("busy_until"))
    )
    return salted_join(duties, overlaps, ["crew_id", start]).select(
        *columns, "busy_until"
    )
