"""Tests that streams match their batch definitions across micro-batches, restarts and crashes."""

import os
import random
import time
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flightloom import schema
from flightloom.feeds import AIRCRAFT, ALERTS, CREW, CSV_FEEDS, EVENTS, FLIGHTS
from flightloom.operators.audit import audit_flights
from flightloom.plans.load import build_load_report
from flightloom.plans.staging import append_audit, build_staging
from flightloom.plans.warehouse import Warehouse
from flightloom.queries.context import AS_OF, materialize_star
from flightloom.queries.registry import QUERIES
from flightloom.queries.streams import stream_audit
from flightloom.schema import AUDIT_TABLE
from flightloom.sources.csv_files import parse_valid_files
from flightloom.sources.store import Store
from flightloom.sources.tables import (
    STAGED_CSV,
    read_feeds,
    read_table,
    stream_table,
    table_path,
)
from flightloom.streaming import monitors
from flightloom.streaming.cycles import AVAILABLE_NOW, await_all
from flightloom.streaming.ingest import ingest
from flightloom.streaming.recall import PartitionedHistory
from flightloom.streaming.staging import start_audit_stream, start_cleansing_stream
from tests.support import (
    create_arrow_table,
    assert_matches_definition,
    assert_same_rows,
    parse_ts,
    create_df,
    create_input_df,
    write_data_dir,
)


class IncrementalFileSource:
    """A streaming source directory that receives one Parquet file at a time."""

    def __init__(self, spark, folder, tables):
        self.spark = spark
        self.folder = str(folder)
        self.delivered = 0
        self.tables = {
            n: random.Random(0).sample(rows, len(rows)) for n, rows in tables.items()
        }

    def deliver(self, table, rows):
        table_dir = Path(table_path(self.folder, table))
        table_dir.mkdir(parents=True, exist_ok=True)
        self.delivered += 1
        temp_file = table_dir / f"_{self.delivered}"
        pq.write_table(create_arrow_table(table, rows), temp_file)
        temp_file.rename(table_dir / f"{self.delivered}.parquet")

    def deliver_third(self, chunk_index, *tables):
        for table in tables:
            self.deliver(table, self.tables[table][chunk_index::3])

    def stream(self, table):
        return stream_table(self.spark, self.folder, table)


@pytest.fixture
def arrivals(spark, tmp_path, messy):
    return IncrementalFileSource(spark, tmp_path / "arrivals", messy)


def crash():
    raise OSError("simulated crash")


def run_with_crash_before_checkpoint(store, source, tables, start_stream):
    """Run three micro-batches; the second crashes between its commit and Spark's checkpoint."""
    source.deliver_third(0, *tables)
    await_all(start_stream(store))
    source.deliver_third(1, *tables)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        await_all(start_stream(Store(store.spark, store.path, on_commit=crash)))
    source.deliver_third(2, *tables)
    await_all(start_stream(store))


def test_ingest(spark, store, arrivals, messy_dir):
    def start_stream(target):
        return ingest(target, arrivals.stream(STAGED_CSV), "csv", AVAILABLE_NOW)

    run_with_crash_before_checkpoint(store, arrivals, [STAGED_CSV], start_stream)
    assert_matches_definition(
        build_load_report(store, "csv"), messy_dir, "load_csv_feeds"
    )
    files_df = read_table(spark, messy_dir, STAGED_CSV)
    for feed in CSV_FEEDS:
        assert_same_rows(
            store.read(feed.table), parse_valid_files(files_df, feed, "file_name")
        )


@pytest.mark.parametrize("feed", [EVENTS, FLIGHTS], ids=lambda feed: feed.name)
def test_cleansing_stream(store, arrivals, messy_dir, feed):
    def start_stream(target):
        return start_cleansing_stream(
            target, arrivals.stream(feed.table), feed, AS_OF.year, AVAILABLE_NOW
        )

    run_with_crash_before_checkpoint(store, arrivals, [feed.table], start_stream)
    clean_df = store.read(feed.clean_table).select(*feed.columns)
    assert_matches_definition(clean_df, messy_dir, feed.clean_table)


def test_audit_appends_each_micro_batch_exactly_once(spark, store, arrivals):
    def start_stream(target):
        return start_audit_stream(
            target, arrivals.stream(FLIGHTS.table), AVAILABLE_NOW, clock=lambda: AS_OF
        )

    append_audit(store, create_input_df(spark, FLIGHTS.table, []), AS_OF)
    run_with_crash_before_checkpoint(store, arrivals, [FLIGHTS.table], start_stream)
    arrivals.deliver(FLIGHTS.table, [])
    await_all(start_stream(store))

    rows = arrivals.tables[FLIGHTS.table]
    states = [[], rows[0::3], rows[0::3] + rows[1::3], rows]
    expected = [
        audit_flights(create_input_df(spark, FLIGHTS.table, s), AS_OF).first()
        for s in states
    ]
    assert_same_rows(store.read(AUDIT_TABLE), expected)


def test_audit_query_returns_latest_entry(spark, messy_dir):
    (latest_entry,) = stream_audit(spark, messy_dir).collect()
    flights_df = read_table(spark, messy_dir, FLIGHTS.table)
    assert latest_entry == audit_flights(flights_df, latest_entry.load_ts).first()


@pytest.mark.parametrize(
    ("keep", "table"),
    [
        (monitors.keep_flight_status, schema.FLIGHT_STATUS),
        (monitors.keep_hourly_delays, schema.HOURLY_DELAYS),
    ],
)
def test_event_monitor(store, arrivals, messy_dir, keep, table):
    def start_stream(target):
        return keep(target, arrivals.stream(EVENTS.table), AVAILABLE_NOW)

    run_with_crash_before_checkpoint(store, arrivals, [EVENTS.table], start_stream)
    assert_matches_definition(store.read(table), messy_dir, table)


def test_origin_punctuality(spark, store, arrivals, messy_dir):
    read_star = materialize_star(
        spark, messy_dir, "dim_flight", "fact_disruption_event"
    )

    def start_stream(target):
        events_df = arrivals.stream(EVENTS.table)
        return monitors.keep_origin_punctuality(
            target, events_df, read_star("dim_flight"), AVAILABLE_NOW
        )

    run_with_crash_before_checkpoint(store, arrivals, [EVENTS.table], start_stream)
    table = schema.ORIGIN_PUNCTUALITY
    assert_matches_definition(store.read(table), messy_dir, table)
    assert_same_rows(
        store.read("fact_disruption_event"), read_star("fact_disruption_event")
    )


def start_alert_confirmations(target, source):
    alerts_df = source.stream(ALERTS.table)
    events_df = source.stream(EVENTS.table)
    return monitors.keep_alert_confirmations(
        target, alerts_df, events_df, AVAILABLE_NOW
    )


def test_alert_confirmations(store, arrivals, messy_dir):
    tables = [ALERTS.table, EVENTS.table]
    run_with_crash_before_checkpoint(
        store,
        arrivals,
        tables,
        lambda target: start_alert_confirmations(target, arrivals),
    )
    table = schema.ALERT_CONFIRMATIONS
    assert_matches_definition(store.read(table), messy_dir, table)


def test_history_prunes_partitions_and_replay_is_idempotent(spark, store):
    def run_batch(batch_id, *rows):
        with store.commit() as commit:
            commit.notes["cycle"] = batch_id
            return PartitionedHistory(
                commit, create_df(spark, "day int, n int", list(rows)), F.col("day")
            )

    for _ in range(2):
        run_batch(0, (-3, 1), (5, 2), (7, 3))
        history = run_batch(1, (-3, 4), (7, 5), (9, 6))
    previous_df = history.recall(history.arrived, ["day"])
    assert_same_rows(previous_df, [(-3, 1), (7, 3)])
    assert not any("part=5" in file for file in previous_df.inputFiles())


def test_delay_after_midnight_confirms_alert_regardless_of_arrival_order(
    store, arrivals
):
    alert_ts = parse_ts("2025-05-01 23:00")
    delay_ts = parse_ts("2025-05-02 02:00")
    alert = {"alert_id": "AL", "alert_ts": alert_ts, "impacted_airport": "AAA"}
    delay = {
        "event_id": "EV",
        "event_ts": delay_ts,
        "status_code": "LATE",
        "delay_minutes": 16,
    }
    for alert_flight_id, delay_flight_id in (("FL1", "FL2"), ("FL2", "FL1")):
        arrivals.deliver(ALERTS.table, [alert | {"flight_id": alert_flight_id}])
        arrivals.deliver(EVENTS.table, [delay | {"flight_id": delay_flight_id}])
        await_all(start_alert_confirmations(store, arrivals))
    assert_same_rows(
        store.read(schema.ALERT_CONFIRMATIONS),
        [
            ("AL", flight_id, alert_ts, True, delay_ts, 16)
            for flight_id in ("FL1", "FL2")
        ],
    )


def test_stream_reprocesses_input_after_batch_rebuild(spark, tmp_path, arrivals):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def write_aircraft(year):
        aircraft = {
            "aircraft_id": "AC",
            "maintenance_status": "OK",
            "manufacture_year": year,
        }
        arrivals.deliver(AIRCRAFT.table, [aircraft])

    def run_stream(year):
        raw_df = arrivals.stream(AIRCRAFT.table)
        await_all(
            start_cleansing_stream(
                warehouse.staging(AIRCRAFT), raw_df, AIRCRAFT, year, AVAILABLE_NOW
            )
        )

    write_aircraft(2026)
    run_stream(2026)
    write_aircraft(2020)
    build_staging(warehouse, read_feeds(spark, arrivals.folder), 2027, [AIRCRAFT])
    write_aircraft(2010)
    run_stream(2027)
    years_df = warehouse.clean(AIRCRAFT).select("manufacture_year")
    assert_same_rows(years_df, [(2026,), (2020,), (2010,)])


def test_processing_time_trigger_picks_up_new_files(store, arrivals, messy_dir):
    arrivals.deliver_third(0, CREW.table)
    query = start_cleansing_stream(
        store, arrivals.stream(CREW.table), CREW, every=timedelta(seconds=0.2)
    )
    try:
        for chunk_index in (1, 2):
            query.processAllAvailable()
            arrivals.deliver_third(chunk_index, CREW.table)
        deadline = time.monotonic() + 60
        while store.snapshot().number < 3 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_definition(store.read(CREW.clean_table), messy_dir, CREW.clean_table)
    assert (Path(urlparse(store.path).path) / "checkpoint-0").is_dir()


def test_backlog_is_split_into_micro_batches_and_old_files_are_processed(
    store, arrivals, messy_dir, monkeypatch
):
    def run_stream():
        await_all(
            start_cleansing_stream(
                store, arrivals.stream(CREW.table), CREW, every=AVAILABLE_NOW
            )
        )

    monkeypatch.setattr("flightloom.sources.tables.MAX_CYCLE_BYTES", 1)
    arrivals.deliver_third(0, CREW.table)
    arrivals.deliver_third(1, CREW.table)
    run_stream()
    assert store.snapshot().number == 2
    arrivals.deliver_third(2, CREW.table)
    os.utime(Path(table_path(arrivals.folder, CREW.table)) / "3.parquet", (1, 1))
    run_stream()
    assert_matches_definition(store.read(CREW.clean_table), messy_dir, CREW.clean_table)


@pytest.mark.parametrize(
    ("name", "definition"),
    [
        ("stream_refresh_flights", "clean_flights"),
        ("stream_flight_status", schema.FLIGHT_STATUS),
        ("stream_delay_monitor", schema.HOURLY_DELAYS),
        ("stream_alert_confirmation", schema.ALERT_CONFIRMATIONS),
    ],
)
def test_stream_without_input_files_returns_empty_table(
    spark, tmp_path, name, definition
):
    result = QUERIES[name](spark, str(tmp_path))
    assert_matches_definition(result, write_data_dir(tmp_path, {}), definition)
