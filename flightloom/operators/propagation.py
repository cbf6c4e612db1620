"""Delay propagation between flights that share aircraft or crew, and between airports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.clock import floor_time
from flightloom.operators.frames import union_all
from flightloom.operators.graph import connected_components, page_rank
from flightloom.operators.insights import delayed_flights
from flightloom.operators.skew import salted_join
from flightloom.operators.timeline import cumulative_window
from flightloom.sources.scratch import job_scratch, materialize

KNOCK_ON_WINDOW = timedelta(minutes=180)
LEG_COLUMNS = (
    "flight_id",
    "aircraft_id",
    "scheduled_departure_ts",
    "scheduled_arrival_ts",
)

_MOVEMENT_KEYS = ["resource", "at", "departs"]


def _build_movements(delayed_legs: DataFrame, crew: DataFrame) -> DataFrame:
    """Build an arrival and a departure row for each delayed flight's aircraft and crew members."""
    aircraft_assignments = delayed_legs.withColumn(
        "resource", F.concat(F.lit("A"), "aircraft_id")
    )
    crew_assignments = crew.dropna(subset="crew_id").select(
        "flight_id", F.concat(F.lit("C"), "crew_id").alias("resource")
    )
    stacked_times = F.stack(
        F.lit(2),
        "scheduled_arrival_ts",
        F.lit(False),
        "scheduled_departure_ts",
        F.lit(True),
    )
    assignments = union_all(
        [aircraft_assignments, salted_join(crew_assignments, delayed_legs, "flight_id")]
    )
    return assignments.select(
        "flight_id", "resource", stacked_times.alias("at", "departs")
    )


def _build_propagation_edges(movements: DataFrame, max_gap: timedelta) -> DataFrame:
    """Build edges with the same connectivity as all arrival-departure pairs within ``max_gap``.

    Movements are assigned to time buckets of width ``max_gap``. Departures are also copied to the
    previous bucket, so every pair shares a bucket. Within a bucket, paired movements form
    contiguous runs. Each flight is linked to its run's minimum flight id, one edge per movement.
    """
    event_ts = F.col("at")
    is_departure = F.col("departs")
    deadline = F.col("reach")
    bucket_start = floor_time(event_ts, max_gap)
    buckets = F.when(
        is_departure, F.array(bucket_start, bucket_start - max_gap)
    ).otherwise(F.array(bucket_start))
    bucket_window = Window.partitionBy("resource", "block")
    asc_window = bucket_window.orderBy("at", "departs")
    desc_window = bucket_window.orderBy(event_ts.desc(), is_departure.desc())

    bucketed = (
        movements.groupBy(*_MOVEMENT_KEYS)
        .agg(F.min("flight_id").alias("least_id"))
        .withColumn("block", F.explode(buckets))
    )
    # Drop departures that are not within max_gap of the latest preceding arrival.
    latest_deadline = F.max(F.when(~is_departure, event_ts + max_gap)).over(
        cumulative_window(asc_window)
    )
    candidates = bucketed.withColumn("reach", latest_deadline).filter(
        event_ts <= deadline
    )

    # Consecutive departures share a run if both are within max_gap after the same arrival.
    previous_deadline = F.max(F.when(is_departure, deadline)).over(
        cumulative_window(asc_window, include_current=False)
    )
    starts_run = is_departure & F.coalesce(event_ts > previous_deadline, F.lit(True))
    runs = candidates.withColumn("starts_run", starts_run).withColumn(
        "run", F.count_if("starts_run").over(cumulative_window(asc_window))
    )
    # Assign each arrival to the next departure's run if that departure is within max_gap.
    next_departure = F.min(F.when(is_departure, F.struct("at", "run"))).over(
        cumulative_window(desc_window)
    )
    paired = runs.withColumn("onward", next_departure).filter(
        F.col("onward.at") <= event_ts + max_gap
    )

    hub = F.min("least_id").over(Window.partitionBy("resource", "block", "onward.run"))
    hubs = paired.select(*_MOVEMENT_KEYS, hub.alias("hub"))
    return (
        salted_join(movements, hubs, _MOVEMENT_KEYS)
        .select("flight_id", "hub")
        .toDF("a", "b")
    )


def find_knock_on_clusters(
    flights: DataFrame,
    events: DataFrame,
    crew: DataFrame,
    max_gap: timedelta = KNOCK_ON_WINDOW,
) -> DataFrame:
    """Cluster delayed flight ids into connected components, each identified by its minimum id.

    Two delayed flights are linked if they share an aircraft or crew member, and one departs within
    ``max_gap`` after the other's scheduled arrival. An unlinked flight forms a singleton cluster.
    """
    delayed_legs = materialize(
        delayed_flights(flights.select(*LEG_COLUMNS), events), "late-flights"
    )
    with job_scratch(flights.sparkSession) as persist_result:
        edges = _build_propagation_edges(
            materialize(_build_movements(delayed_legs, crew), "movements"), max_gap
        )
        components = persist_result(
            connected_components(edges).toDF("flight_id", "leader")
        )
    members = (
        delayed_legs.select("flight_id")
        .distinct()
        .join(components, "flight_id", "left")
        .withColumn("leader", F.coalesce("leader", "flight_id"))
    )
    clusters = components.groupBy("leader").agg(
        F.min("flight_id").alias("least_id"), F.count("*").alias("size")
    )
    return salted_join(members, clusters, "leader", "left").select(
        "flight_id",
        F.coalesce("least_id", "flight_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def airport_disruption_rank(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Rank airports by PageRank over the route graph, weighted by delayed flight count."""
    route_columns = ["origin_airport", "destination_airport"]
    route_counts = (
        delayed_flights(flights.dropna(subset=route_columns), events)
        .groupBy(*route_columns)
        .count()
    )
    edges = materialize(
        route_counts.toDF("source", "target", "weight"), "delayed-routes"
    )
    inbound_counts = (
        edges.groupBy("target").sum("weight").toDF("node", "delayed_arrivals")
    )
    return (
        page_rank(edges)
        .join(inbound_counts, "node", "left")
        .fillna(0, "delayed_arrivals")
        .select(F.col("node").alias("airport_code"), "delayed_arrivals", "score")
        .orderBy(F.desc("score"), "airport_code")
    )
