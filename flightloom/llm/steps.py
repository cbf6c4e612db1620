"""Run operators as materialized steps to tolerate executor loss and free scratch disk space."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.operators.frames import union_all
from flightloom.session import session_settings
from flightloom.sources.scratch import job_scratch

_STEP_SETTINGS = {
    # Each step's result is materialized, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Python workers use memory outside the executor heap, so keep their batches small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Steps join materialized tables and rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes shuffle files after each step and ``materialize`` output on exit.

    Yields a function that saves a result to the shared checkpoint directory, where it outlives
    the scope.
    """
    with session_settings(spark, _STEP_SETTINGS), job_scratch(spark) as checkpoint:
        yield checkpoint


def run_in_batches(
    docs: DataFrame, job: Callable[[DataFrame], DataFrame], n_batches: int
) -> DataFrame:
    """Run a per-document job sequentially on hash-partitioned batches and union the results.

    The job must checkpoint its result within ``stored_steps``, so each batch's shuffle files are
    deleted before the next starts. This divides peak scratch disk usage by ``n_batches``, at the
    cost of one extra scan per batch.
    """
    batch_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_batches))
    return union_all([job(docs.filter(batch_id == i)) for i in range(n_batches)])
