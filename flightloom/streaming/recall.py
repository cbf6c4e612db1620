"""File-backed row history for streams, with lookup by key from each micro-batch.

Streams that must retain every row store that history in files rather than in Spark's state store,
which would grow without bound on the executors' disks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.operators.skew import range_partition_and_sort
from flightloom.session import estimated_bytes
from flightloom.sources.scratch import materialize
from flightloom.sources.store import Commit

# Target bytes and output partitions per write task. The latter matters when a backlog spans years.
_TASK_BYTES = 2**26
_TASK_PARTITIONS = 64


class PartitionedHistory:
    """A micro-batch's view of a plain Parquet directory, partitioned by a number such as the day.

    The history is written outside the store's commits, so a retried micro-batch appends its rows
    again. Rows are therefore tagged with their batch ID, and ``recall`` deduplicates them.
    """

    def __init__(self, commit: Commit, batch_df: DataFrame, partition_expr: Column):
        """Append ``batch_df`` to the history and expose its materialized rows as ``arrived``."""
        self._folder = commit.store.folder
        self._cycle = commit.notes["cycle"]
        self._name = f"history-{commit.notes.get('generation', 0)}"
        self._partition = partition_expr
        self.arrived = materialize(batch_df, "arrived")
        tagged_df = self.arrived.withColumns(
            {"_cycle": F.lit(self._cycle), "part": partition_expr}
        )
        self._schema = tagged_df.drop("part").schema
        num_partitions = tagged_df.select("part").distinct().count()
        num_tasks = 1 + max(
            estimated_bytes(self.arrived) // _TASK_BYTES,
            num_partitions // _TASK_PARTITIONS,
        )
        writer = range_partition_and_sort(tagged_df, "part", tasks=num_tasks).write
        writer.parquet(
            f"{self._folder.path}/{self._name}", "append", partitionBy="part"
        )

    def recall(self, lookup_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return rows from earlier micro-batches that match ``lookup_df`` in a null-safe join.

        Only the partitions referenced by ``lookup_df`` are listed and read.
        """
        if self._cycle == 0:
            return self.arrived.limit(0)
        partition_rows = lookup_df.select(self._partition).distinct().collect()
        partition_values = ",".join(str(value) for (value,) in partition_rows)
        folders = (
            self._folder.find(f"{self._name}/part={{{partition_values}}}")
            if partition_values
            else []
        )
        paths = (f"{self._folder.path}/{folder}" for folder in folders)
        history_df = lookup_df.sparkSession.read.schema(self._schema).parquet(*paths)

        keys_df = lookup_df.select(
            *(F.col(key).alias(f"wanted_{key}") for key in join_keys)
        ).distinct()
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"wanted_{key}")) for key in join_keys
        ]
        matched_df = history_df.filter(F.col("_cycle") < self._cycle).join(
            keys_df, join_condition, "left_semi"
        )
        return matched_df.distinct().drop("_cycle")
