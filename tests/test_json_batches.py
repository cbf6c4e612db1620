"""Test that staged JSON files reach Python UDFs in small Arrow batches, using synthetic files."""

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightloom.feeds import EVENTS
from flightloom.plans.load import load_files
from flightloom.queries import loading
from flightloom.queries.context import read_staged_deliveries
from flightloom.sources.tables import STAGED_JSON
from tests.support import assert_same_rows, parse_ts, write_data_dir

NUM_FILES = 40


@pytest.fixture(scope="module")
def long_files_dir(spark, tmp_path_factory):
    """Stage large files that compress well enough for a single task to read them all."""

    def build_file_row(index):
        content = f"[{json.dumps({'event_id': str(index), 'tags': ['a']}):250000}]"
        metadata = {
            "file_name": str(index),
            "feed": EVENTS.table,
            "arrived_ts": parse_ts("2026-06-01"),
        }
        return metadata | {"content": content}

    files = [build_file_row(index) for index in range(NUM_FILES)]
    return write_data_dir(tmp_path_factory.mktemp("long"), {STAGED_JSON: files})


@pytest.fixture
def files_in_small_batches(spark, monkeypatch):
    """Return an accumulator counting files passed to Arrow UDFs in batches under 4 MB."""
    file_count = spark.sparkContext.accumulator(0)
    arrow_udf = F.arrow_udf

    def instrument(func):
        def wrapper(contents: pa.Array) -> pa.Array:
            file_count.add(len(contents) if contents.nbytes < 4 * 2**20 else 0)
            return func(contents)

        return wrapper

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: arrow_udf(instrument(func), return_type),
    )
    return file_count


def test_load_files_uses_small_batches(
    spark, store, long_files_dir, files_in_small_batches
):
    load_files(store, read_staged_deliveries(spark, long_files_dir))
    assert_same_rows(
        store.read(EVENTS.table).select("event_id"), zip(map(str, range(NUM_FILES)))
    )
    assert files_in_small_batches.value == NUM_FILES


def test_load_event_files_uses_small_batches(
    spark, long_files_dir, files_in_small_batches
):
    events_df = loading.load_event_files(spark, long_files_dir)
    assert_same_rows(
        events_df.select("event_id", "tags"), [(str(n), "a") for n in range(NUM_FILES)]
    )
    assert files_in_small_batches.value == NUM_FILES


def test_shred_events_uses_small_batches(spark, long_files_dir, files_in_small_batches):
    events_df = loading.shred_events(spark, long_files_dir)
    assert_same_rows(
        events_df.select("event_id", "tags"), [(str(n), "a") for n in range(NUM_FILES)]
    )
    assert files_in_small_batches.value == NUM_FILES


def test_json_load_report_uses_small_batches(
    spark, long_files_dir, files_in_small_batches
):
    report_df = loading.json_load_report(spark, long_files_dir)
    assert_same_rows(
        report_df, [(str(n), EVENTS.table, "LOADED", 1, 0, 1) for n in range(NUM_FILES)]
    )
    assert files_in_small_batches.value == NUM_FILES
