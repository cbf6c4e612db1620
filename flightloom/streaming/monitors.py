"""Live tables computed from the status event and alert streams.

Each table converges to the same result regardless of arrival order, batching or restarts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.feeds import ALERTS, EVENTS
from flightloom.functions.clock import epoch_hours, floor_time
from flightloom.functions.punctuality import (
    ON_TIME_PERCENTAGE,
    delay_or_zero,
    is_delayed,
)
from flightloom.functions.text import normalise_code
from flightloom.operators import cleanse, reports
from flightloom.operators.frames import sum_columns, union_all
from flightloom.operators.star import build_fact_rows
from flightloom.operators.timeline import with_lookahead_aggregates
from flightloom.schema import (
    ALERT_CONFIRMATIONS,
    DIM_FLIGHT,
    DISRUPTIONS,
    FLIGHT_STATUS,
    HOURLY_DELAYS,
    LIVE_TABLES,
    ORIGIN_PUNCTUALITY,
)
from flightloom.sources.scratch import materialize
from flightloom.sources.store import Commit, Store
from flightloom.streaming.cycles import REFRESH_INTERVAL, start_commit_stream
from flightloom.streaming.recall import PartitionedHistory

CONFIRMATION_WINDOW = timedelta(hours=3)

HOUR = "hour_number"


def _day_partition() -> Column:
    """Return the epoch day of ``HOUR``, used as the partition key of the monitors' histories."""
    return F.floor(F.col(HOUR) / 24)


def _filter_valid_events(events: DataFrame) -> DataFrame:
    """Return raw events that pass validation. They are not flattened, so untagged events remain."""
    return events.filter(cleanse.passes(EVENTS)).withColumn(
        "delay_minutes", delay_or_zero()
    )


def keep_flight_status(
    target: Store, events: DataFrame, every: timedelta | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Start a stream that maintains each flight's latest event (by event time) and maximum delay.

    The state store holds one row per flight, and each micro-batch upserts only affected flights.
    """
    latest_event = F.max(
        F.struct("event_ts", "event_id", "status_code", "delay_minutes")
    )
    statuses = (
        _filter_valid_events(events)
        .withColumn("status_code", F.upper("status_code"))
        .groupBy("flight_id")
        .agg(latest_event.alias("latest"), F.max("delay_minutes").alias("max_delay"))
        .select("flight_id", "latest.*", "max_delay")
        .select(
            "flight_id",
            "event_id",
            "event_ts",
            "status_code",
            "delay_minutes",
            "max_delay",
        )
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.upsert(FLIGHT_STATUS, batch_df, ["flight_id"])

    return start_commit_stream(target, statuses, process_batch, every)


def keep_hourly_delays(
    target: Store, events: DataFrame, every: timedelta | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Start a stream that maintains event counts, delay counts and max delay per airport and hour.

    Duplicate events count once, however late they arrive. To deduplicate them, events are stored in
    a history partitioned by day, and each micro-batch recomputes the affected hours from it.
    """
    keys = ["airport_code", "hour_start"]
    valid_events = (
        _filter_valid_events(events)
        .dropna(subset="event_ts")
        .select(
            "event_id",
            "event_ts",
            "delay_minutes",
            normalise_code("airport_code").alias("airport_code"),
            epoch_hours(F.col("event_ts")).alias(HOUR),
        )
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        history = PartitionedHistory(commit, batch_df, _day_partition())
        hourly_metrics = (
            union_all(
                [
                    history.arrived,
                    history.recall(history.arrived, [HOUR, "airport_code"]),
                ]
            )
            .distinct()
            .withColumn("hour_start", floor_time(F.col("event_ts"), timedelta(hours=1)))
            .groupBy(*keys)
            .agg(
                F.count("*").alias("event_count"),
                F.count_if(is_delayed()).alias("delayed_events"),
                F.max("delay_minutes").alias("max_delay"),
            )
        )
        commit.upsert(HOURLY_DELAYS, hourly_metrics, keys)

    return start_commit_stream(target, valid_events, process_batch, every)


def keep_origin_punctuality(
    target: Store,
    events: DataFrame,
    dim_flight: DataFrame,
    every: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Start a stream that builds disruption facts and maintains punctuality per origin airport.

    ``dim_flight`` must be fully loaded beforehand. Each micro-batch appends its facts and adds
    their counts to the stored totals in the same commit.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        fact_rows = build_fact_rows(DISRUPTIONS, batch_df, {DIM_FLIGHT: dim_flight})
        facts = commit.append(DISRUPTIONS.name, fact_rows.select(*DISRUPTIONS.columns))
        count_deltas = reports.flight_delays(facts, dim_flight).select(
            "origin_airport",
            F.col("event_rows").alias("total_flights"),
            F.col("delayed_rows").alias("delayed_flights"),
        )
        totals = (
            union_all(
                [
                    count_deltas,
                    commit.read(ORIGIN_PUNCTUALITY, LIVE_TABLES[ORIGIN_PUNCTUALITY]),
                ]
            )
            .groupBy("origin_airport")
            .agg(*sum_columns("total_flights", "delayed_flights"))
            .withColumn("on_time_percentage", F.expr(ON_TIME_PERCENTAGE))
        )
        commit.replace(ORIGIN_PUNCTUALITY, totals)

    # Spark does not prune columns across the foreachBatch boundary, so select them explicitly.
    clean_events = cleanse.clean(events, EVENTS, columns=DISRUPTIONS.feed_columns)
    return start_commit_stream(target, clean_events, process_batch, every)


def _explode_by_hour(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per clock hour from ``start`` to ``end``, inclusive."""
    return df.withColumn(
        HOUR, F.explode(F.sequence(epoch_hours(start), epoch_hours(end)))
    )


def keep_alert_confirmations(
    target: Store,
    alerts: DataFrame,
    events: DataFrame,
    every: timedelta | None = REFRESH_INTERVAL,
    window: timedelta = CONFIRMATION_WINDOW,
) -> StreamingQuery:
    """Start a stream that tracks whether each alert's flight was delayed within ``window`` after it.

    Alerts without a timestamp are skipped. A stream-stream join would keep unbounded state for both
    streams and pair every alert of a hot flight key with every event. Instead, both are stored in
    one history partitioned by day. Each micro-batch evaluates its new alerts and re-evaluates the
    earlier alerts that its delay events could confirm.
    """
    event_time = F.col("at")
    is_alert = F.isnotnull("alert_id")
    clean_alerts = cleanse.clean(
        alerts, ALERTS, columns=["flight_id", "alert_ts", "alert_id"]
    )
    delayed_events = (
        _filter_valid_events(events)
        .filter(is_delayed())
        .select("flight_id", "event_ts", "delay_minutes")
    )
    column_renames = {"alert_ts": "at", "event_ts": "at"}
    alerts_and_delays = (
        union_all(
            df.withColumnsRenamed(column_renames)
            for df in (clean_alerts, delayed_events)
        )
        .dropna(subset="at")
        .withColumn(HOUR, epoch_hours(event_time))
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        history = PartitionedHistory(commit, batch_df.distinct(), _day_partition())
        new_rows = history.arrived

        def union_batch_with_history(
            lookup_df: DataFrame, start: Column, end: Column
        ) -> DataFrame:
            lookup_hours = _explode_by_hour(lookup_df, start, end)
            return union_all(
                [new_rows, history.recall(lookup_hours, [HOUR, "flight_id"])]
            )

        candidate_alerts = union_batch_with_history(
            new_rows.filter(~is_alert), event_time - window, event_time
        ).filter(is_alert)
        affected_alerts = materialize(candidate_alerts.distinct(), "alerts")
        delays = (
            union_batch_with_history(affected_alerts, event_time, event_time + window)
            .filter(~is_alert)
            .withColumns(
                {"first_delay_ts": event_time, "max_delay": F.col("delay_minutes")}
            )
        )
        aggregations = {"first_delay_ts": F.min, "max_delay": F.max}
        confirmations = with_lookahead_aggregates(
            affected_alerts, delays, "flight_id", "at", window, aggregations
        ).select(
            "alert_id",
            "flight_id",
            event_time.alias("alert_ts"),
            F.isnotnull("max_delay").alias("confirmed"),
            *aggregations,
        )
        commit.upsert(
            ALERT_CONFIRMATIONS, confirmations, ["alert_id", "flight_id", "alert_ts"]
        )

    return start_commit_stream(target, alerts_and_delays, process_batch, every)
