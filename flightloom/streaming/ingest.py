"""Ingest delivered files into the raw layer as they arrive."""

from __future__ import annotations

from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightloom.plans.load import load_files
from flightloom.sources.store import Store
from flightloom.streaming.cycles import REFRESH_INTERVAL, build_stream_writer

# The CSV and JSON streams commit to the same store, so their loads must not run concurrently.
_load_lock = Lock()


def ingest(
    raw_store: Store,
    files_df: DataFrame,
    file_format: str,
    interval: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Start ingesting a stream of ``CSV`` or ``JSON`` files, using the same rules as batch loads.

    Invalid files are recorded in the load history without stopping the stream. The history also
    makes loads idempotent: replayed micro-batches and already batch-loaded files add no duplicates.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with _load_lock:
            load_files(raw_store, {file_format: batch_df})

    return (
        build_stream_writer(
            files_df, f"{raw_store.path}/checkpoint-{file_format}", interval
        )
        .foreachBatch(load_batch)
        .start()
    )
