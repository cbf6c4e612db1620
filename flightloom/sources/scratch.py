"""Scratch storage for intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flightloom.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch root in the checkpoint folder, falling back to the shared warehouse."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
    )
    return f"{folder.rstrip('/')}/flightloom"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that every executor can access."""
    return (
        f"{_job_folder.get() or _get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


def _store(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the block on exit.

    Yields a function that works like ``materialize``, for results that must outlive the block.
    """
    results_path = scratch_path(spark, "results")
    shared_folder = Folder(spark, _get_shared_folder(spark))
    with shared_folder.temporary_subfolder() as name:
        token = _job_folder.set(f"{shared_folder.path}/{name}")
        try:
            yield lambda rows: _store(rows, f"{results_path}/{uuid.uuid4().hex}")
        finally:
            _job_folder.reset(token)


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once.

    Unlike a cache, the table survives executor loss, so non-deterministic values stay stable. Its
    file size also tells Spark whether it can be broadcast, and adaptive query execution can split
    skewed partitions when joining with it, which is not possible when the join reuses the
    partitioning of an aggregation.
    """
    return _store(rows, scratch_path(rows.sparkSession, label), partition_by)
