"""Column profiles of the raw feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.feeds import FEEDS, Feed
from flightloom.functions.text import normalise_code
from flightloom.operators.frames import sum_columns, union_all
from flightloom.session import (
    bytes_setting,
    estimated_bytes,
    session_settings,
    shuffle_partitions,
)
from flightloom.sources.scratch import materialize
from flightloom.sources.tables import FeedReader

TASK_BYTES = 8 * 2**20
"""Target compressed input size per task. Its distinct values need many times that in memory."""

_UNKNOWN_BYTES = 2**50
"""Spark's size estimate exceeds this threshold when a source's size is unknown."""

# The profiled columns, as (feed, field, name). Structs are expanded into their nested fields.
_COLUMNS = [
    (feed, field, name)
    for feed in FEEDS
    for field in feed.fields
    for name in [f"{field.name}.{member}" for member in field.members] or [field.name]
]


def _unpivot_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot a feed to rows of ``column`` index and string ``value``, reading each value once."""
    stack_args, parts = [], []
    for index, (column_feed, field, name) in enumerate(_COLUMNS):
        if column_feed is feed and field.repeated:
            parts.append(df.select(F.lit(index), F.explode(name)))
        elif column_feed is feed:
            stack_args.append(f"{index}, STRING({name})")
    parts.append(df.selectExpr(f"stack({len(stack_args)}, {', '.join(stack_args)})"))
    return union_all(part.toDF("column", "value") for part in parts).withColumn(
        "n", F.lit(1)
    )


def _lookup_by_column_index(values: list) -> Column:
    return F.get(F.lit(values), "column")


def _task_sizing_settings(
    spark: SparkSession, inputs: Iterable[DataFrame]
) -> dict[str, str]:
    """Return Spark settings that cap partition size so the task count scales with the input."""
    total_bytes = sum(
        size for size in map(estimated_bytes, inputs) if size < _UNKNOWN_BYTES
    )
    # Shuffle data is larger than the stored input.
    num_partitions = max(shuffle_partitions(spark), 2 * total_bytes // TASK_BYTES)
    size_limit_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        name: str(min(bytes_setting(spark, name), TASK_BYTES))
        for name in size_limit_keys
    }
    return settings | {"spark.sql.shuffle.partitions": str(num_partitions)}


def profile_feeds(raw: FeedReader) -> DataFrame:
    """Compute value, null and exact distinct counts for each raw column.

    String columns also get a blank count, a normalised distinct count and their most frequent
    value. Each task holds its distinct values in memory, so the job runs eagerly while the
    partition size limits are in effect.
    """
    feeds = {feed: raw(feed) for feed in FEEDS}
    unpivoted = union_all(_unpivot_feed(df, feed) for feed, df in feeds.items())
    with session_settings(
        unpivoted.sparkSession,
        _task_sizing_settings(unpivoted.sparkSession, feeds.values()),
    ):
        return materialize(_compute_column_stats(unpivoted), "profile")


def _compute_column_stats(unpivoted: DataFrame) -> DataFrame:
    """Aggregate unpivoted values into per-column statistics.

    Counts roll up from raw value to normalised value to column, with partial aggregation before
    each shuffle, so a heavily skewed value contributes only one row per task.
    """
    value, frequency = F.col("value"), F.col("n")
    column_indices = unpivoted.sparkSession.range(len(_COLUMNS), numPartitions=1)
    placeholders = column_indices.selectExpr("INT(id) AS column", "0 AS n")
    normalised_counts = (
        union_all([unpivoted, placeholders])
        .groupBy("column", "value")
        .agg(*sum_columns("n"))
        .groupBy("column", normalise_code("value").alias("form"))
        .agg(
            F.sum(frequency).alias("occurrences"),
            F.count(value).alias("spellings"),
            F.min(
                F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
            ).alias("top"),
        )
    )

    def count_occurrences(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("occurrences")).otherwise(0))

    is_string = _lookup_by_column_index(
        [field.type == "string" for _, field, _ in _COLUMNS]
    )
    string_metrics = {
        "blank_count": count_occurrences(F.col("form") == ""),
        "tidy_distinct_count": F.count("form"),
        "top_value": F.min("top")["value"],
        "top_count": F.coalesce(-F.min("top")["rarity"], F.lit(0)),
    }
    return (
        normalised_counts.groupBy("column")
        .agg(
            _lookup_by_column_index([feed.table for feed, _, _ in _COLUMNS]).alias(
                "table_name"
            ),
            _lookup_by_column_index([name for _, _, name in _COLUMNS]).alias(
                "column_name"
            ),
            F.sum("occurrences").alias("value_count"),
            count_occurrences(F.isnull("form")).alias("null_count"),
            F.sum("spellings").alias("distinct_count"),
            *(
                F.when(is_string, metric).alias(name)
                for name, metric in string_metrics.items()
            ),
        )
        .drop("column")
    )
