"""Streaming jobs that process all available data in the data directory and then stop."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom import schema
from flightloom.feeds import ALERTS, EVENTS, FEEDS, FLIGHTS, Feed
from flightloom.operators.frames import with_labels, union_all
from flightloom.plans.load import CSV
from flightloom.plans.warehouse import Warehouse
from flightloom.queries.context import (
    AS_OF,
    STAGED_TABLES,
    create_scratch_warehouse,
    materialize_star,
)
from flightloom.sources.tables import STAGED_CSV, stream_table
from flightloom.streaming import monitors
from flightloom.streaming.cycles import AVAILABLE_NOW, await_all
from flightloom.streaming.ingest import ingest
from flightloom.streaming.service import follow
from flightloom.streaming.staging import (
    start_audit_stream,
    start_cleansing_stream,
    read_latest_audit,
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV files for all six feeds and return the flights with their file names."""
    raw_store = Warehouse.scratch(spark).raw
    await_all(
        ingest(raw_store, stream_table(spark, data_dir, STAGED_CSV), CSV, AVAILABLE_NOW)
    )
    return raw_store.read(FLIGHTS.table, f"file_name string, {FLIGHTS.schema}")


def _run_cleansing_streams(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> dict[Feed, DataFrame]:
    """Run one cleansing stream per feed concurrently and return the clean tables by feed."""
    warehouse = Warehouse.scratch(spark)

    def start_stream(feed: Feed) -> StreamingQuery:
        raw_stream = stream_table(spark, data_dir, feed.table)
        return start_cleansing_stream(
            warehouse.staging(feed), raw_stream, feed, AS_OF.year, AVAILABLE_NOW
        )

    await_all(*map(start_stream, feeds))
    return {f: warehouse.staging(f).read(f.clean_table, f.flat_schema) for f in feeds}


def stream_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into the seven append-only clean tables and count rows and distinct ids in each."""
    tables = _run_cleansing_streams(
        spark, data_dir, [feed for feed in FEEDS if feed is not FLIGHTS]
    )

    def count_rows_and_ids(feed: Feed) -> DataFrame:
        distinct_ids = F.count_distinct(feed.columns[0]).alias("distinct_ids")
        counts = tables[feed].agg(F.count("*").alias("clean_rows"), distinct_ids)
        return with_labels(counts, feed=feed.name)

    return union_all(map(count_rows_and_ids, tables))


def stream_refresh_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the clean flight table as schedule versions arrive, and return it."""
    return _run_cleansing_streams(spark, data_dir, [FLIGHTS])[FLIGHTS].select(
        *FLIGHTS.columns
    )


def stream_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log cumulative flight counts for each micro-batch and return the latest audit entry."""
    audit_store = Warehouse.scratch(spark).audit
    await_all(
        start_audit_stream(
            audit_store, stream_table(spark, data_dir, FLIGHTS.table), AVAILABLE_NOW
        )
    )
    return read_latest_audit(audit_store)


def _run_monitor(
    table: str, start_monitor: Callable[..., StreamingQuery], *inputs: DataFrame
) -> DataFrame:
    """Run a monitor over all available input and return its live table."""
    target = Warehouse.scratch(inputs[0].sparkSession).live(table)
    await_all(start_monitor(target, *inputs, every=AVAILABLE_NOW))
    return target.read(table, schema.LIVE_TABLES[table])


def stream_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each flight's latest status and maximum delay, handling out-of-order events."""
    events = stream_table(spark, data_dir, EVENTS.table)
    return _run_monitor(schema.FLIGHT_STATUS, monitors.keep_flight_status, events)


def stream_delay_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported delays per airport and hour as events arrive."""
    events = stream_table(spark, data_dir, EVENTS.table)
    return _run_monitor(schema.HOURLY_DELAYS, monitors.keep_hourly_delays, events)


def stream_on_time_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track punctuality per origin by joining incoming events to the clean schedule."""
    events = stream_table(spark, data_dir, EVENTS.table)
    flights = materialize_star(spark, data_dir, schema.DIM_FLIGHT.name)(
        schema.DIM_FLIGHT.name
    )
    return _run_monitor(
        schema.ORIGIN_PUNCTUALITY, monitors.keep_origin_punctuality, events, flights
    )


def stream_alert_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each alert was followed by an actual delay within three hours."""
    alerts, events = (
        stream_table(spark, data_dir, feed.table) for feed in (ALERTS, EVENTS)
    )
    return _run_monitor(
        schema.ALERT_CONFIRMATIONS, monitors.keep_alert_confirmations, alerts, events
    )


def stream_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files from all feeds through every layer and return punctuality per origin."""
    warehouse = create_scratch_warehouse(spark, data_dir, "scratch_streamed_")
    file_streams = {
        fmt: stream_table(spark, data_dir, table)
        for fmt, table in STAGED_TABLES.items()
    }
    follow(warehouse, file_streams, AS_OF.year, AVAILABLE_NOW, with_monitors=False)
    return warehouse.live(schema.ORIGIN_PUNCTUALITY).read(schema.ORIGIN_PUNCTUALITY)
