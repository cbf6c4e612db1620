"""Run streams in micro-batches, each of which is committed to a store exactly once.

These streams set no watermark, because rows arrive hours to years late and would be dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightloom.session import session_settings
from flightloom.sources.scratch import job_scratch
from flightloom.sources.store import Commit, Store

REFRESH_INTERVAL = timedelta(minutes=5)

AVAILABLE_NOW = None
"""Pass as the trigger interval to process all available data and then stop."""

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def build_stream_writer(
    stream_df: DataFrame, checkpoint: str, interval: timedelta | None
) -> DataStreamWriter:
    """Build a writer that resumes from ``checkpoint`` and triggers at the given ``interval``."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    if interval is AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    )


def start_commit_stream(
    target: Store,
    stream_df: DataFrame,
    apply_batch: Callable[[Commit, DataFrame], None],
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a stream that passes each batch's new or updated rows to ``apply_batch`` in a commit.

    The commit records the batch ID, so a micro-batch that Spark replays after a restart is skipped.
    The checkpoint is kept in the store. A batch rebuild of the store starts a new generation with a
    new checkpoint. Aggregation state is kept off-heap in RocksDB, unless the session overrides it.
    """
    generation = target.snapshot().notes.get("generation", 0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with job_scratch(target.spark), target.commit() as commit:
            last_batch_id = commit.notes.get("cycle", -1)
            is_current_generation = commit.notes.get("generation", 0) == generation
            if not is_current_generation or batch_id not in (
                last_batch_id,
                last_batch_id + 1,
            ):
                raise RuntimeError(
                    f"{target.path} no longer matches this stream's checkpoint."
                )
            if batch_id == last_batch_id:
                # Spark's state store only advances if the replayed batch is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            commit.notes["cycle"] = batch_id
            apply_batch(commit, batch_df)

    spark = stream_df.sparkSession
    defaults = {_STATE_PROVIDER: _ROCKSDB, _CHANGELOG: "true"}
    with session_settings(
        spark, {k: spark.conf.get(k, None) or v for k, v in defaults.items()}
    ):
        writer = build_stream_writer(
            stream_df, f"{target.path}/checkpoint-{generation}", interval
        )
        return writer.outputMode("update").foreachBatch(process_batch).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
