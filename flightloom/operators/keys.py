"""Gap-free surrogate keys without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.operators.skew import range_partition_and_sort
from flightloom.sources.scratch import materialize


def add_surrogate_key(
    df: DataFrame, key_col: str, order_by: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Prepend a column ``key_col`` of unique, consecutive integers beginning at ``start``.

    With ``order_by``, keys follow those columns in ascending order, nulls last, regardless of input
    order or partitioning. Without it, no shuffle is needed and key assignment is arbitrary.

    Rows are numbered within each partition, then offset by the row count of preceding partitions.
    They are materialized between the two steps, so keys are stable across repeated reads and
    executor loss. Only the minimum id and row count of each partition are collected to the driver.
    """
    columns = df.columns
    if order_by:
        df = range_partition_and_sort(df, *map(F.asc_nulls_last, order_by))
    id_columns = {
        "_partition": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.withColumns(id_columns), key_col)
    partition_stats = sorted(
        indexed.groupBy("_partition").agg(F.min("_id"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_key = start
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_key - first_id
        next_key += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_partition]")
    return indexed.select((F.col("_id") + offset).alias(key_col), *columns)
