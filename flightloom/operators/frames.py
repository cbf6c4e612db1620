"""DataFrame helpers for combining partial results into a report."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.session import shuffle_partitions

_REPEAT_CHUNK_SIZE = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    combined = union_all(dfs)
    return combined.agg(*(F.max(column).alias(column) for column in combined.columns))


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify each result after a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def placeholder_rows(spark: SparkSession, column: str, values: list[str]) -> DataFrame:
    """Create one row per value. Union these with an aggregation's input to retain empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(values)).alias(column)
    )


def row_count(df: DataFrame, output_col: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias(output_col))


def sum_columns(*columns: str) -> list[Column]:
    """Build a sum for each column, keeping its name and returning 0 for empty or all-null input."""
    return [F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in columns]


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    Large counts are chunked and repartitioned first, to spread one row's copies across tasks.
    """
    columns = [column for column in df.columns if column != count_col]
    remaining = F.explode(
        F.sequence(count_col, F.lit(1), F.lit(-_REPEAT_CHUNK_SIZE))
    ).alias("_left")
    copies = F.array_repeat(
        F.lit(True), F.least("_left", F.lit(_REPEAT_CHUNK_SIZE)).cast("int")
    )
    chunks = df.select(*columns, remaining).repartition(
        shuffle_partitions(df.sparkSession)
    )
    return chunks.select(*columns, F.explode(copies)).select(*columns)
