"""Join and partitioning helpers for skewed data.

Source systems send a default flight id when the real one is missing, so hot keys are expected.
These optimizations never change results. Counts and size estimates only affect work distribution.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.session import bytes_setting, estimated_bytes, shuffle_partitions

SPLITS_PER_PARTITION = 8
"""Hot key splits are hash-partitioned, so each partition needs several to balance the load."""

MIN_SPLIT_ROWS = 100
"""Minimum target cost of a hot key split, in input plus output rows."""

MIN_TASK_BYTES = 128 * 1024
"""Minimum on-disk input size that justifies a separate task when rows need parsing."""

BLOCK_ROWS = 512
"""Number of consecutive rows in a file whose key lookups are batched together."""


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    threshold = bytes_setting(rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return estimated_bytes(rows) <= threshold


def repartition_if_small(
    rows: DataFrame, bytes_per_task: int = MIN_TASK_BYTES
) -> DataFrame:
    """Repartition an input whose scan is too small to use all cores, before costly per-row work.

    Larger inputs already have enough partitions and are returned unchanged, without a shuffle.
    """
    spark = rows.sparkSession
    size_bytes = estimated_bytes(rows)
    scan_tasks = (
        size_bytes // bytes_setting(spark, "spark.sql.files.openCostInBytes") + 1
    )
    target_tasks = min(
        size_bytes // bytes_per_task, spark.sparkContext.defaultParallelism
    )
    return rows.repartition(target_tasks) if target_tasks >= 2 * scan_tasks else rows


def salt(rows: DataFrame) -> Column:
    """Return a salt that spreads rows with equal keys, and duplicates from different partitions.

    The salt is independent of row order, so a retried task sends each row to the same partition.
    """
    return F.xxhash64(F.spark_partition_id(), rows["*"])


def range_partition_and_sort(
    rows: DataFrame, *sort_cols: Column | str, tasks: int | None = None
) -> DataFrame:
    """Sort rows into balanced range partitions that overlap only at boundary values."""
    salted = rows.withColumn("_salt", salt(rows))
    partition_args = (tasks, *sort_cols, "_salt") if tasks else (*sort_cols, "_salt")
    return (
        salted.repartitionByRange(*partition_args)
        .drop("_salt")
        .sortWithinPartitions(*sort_cols)
    )


@dataclass(frozen=True)
class HotKeys:
    """Salting plan for a join: each hot key's cost share and per-side split counts, by key hash."""

    shares: dict[int, float] = field(default_factory=dict)
    row_parts: dict[int, int] = field(default_factory=dict)
    lookup_parts: dict[int, int] = field(default_factory=dict)


def find_hot_keys(
    rows: DataFrame, lookups: Mapping[str, DataFrame]
) -> dict[str, HotKeys]:
    """Build a salting plan for joining ``rows`` to each of ``lookups``, keyed by join column.

    All sides are counted in one pass over the join keys, skipped if every lookup can be broadcast.
    A key's cost is its input rows on both sides plus its output rows. A key is hot if that exceeds
    one split's share of the join's total cost. The number of hot keys is therefore bounded by the
    number of splits, so all of them can be salted.
    """
    plans = {column: HotKeys() for column in lookups}
    shuffle_cols = [
        column for column, lookup in lookups.items() if not fits_broadcast(lookup)
    ]
    if not shuffle_cols:
        return plans
    key_exprs = [
        f"{join_id}, xxhash64(`{column}`)"
        for join_id, column in enumerate(shuffle_cols)
    ]
    stacked_keys = rows.selectExpr(
        f"stack({len(key_exprs)}, {', '.join(key_exprs)})", "1D", "0D"
    )
    for column, key in zip(shuffle_cols, key_exprs):
        stacked_keys = stacked_keys.union(
            lookups[column].selectExpr(f"stack(1, {key})", "0D", "1D")
        )
    counts = (
        stacked_keys.toDF("join", "key", "rows", "lookups")
        .groupBy("join", "key")
        .agg(F.sum("rows").alias("rows"), F.sum("lookups").alias("lookups"))
    )
    join_id = F.col("join")
    cost = F.expr("rows + lookups + rows * lookups")
    join_costs = F.array(
        *(F.sum(F.when(join_id == index, cost)) for index in range(len(key_exprs)))
    )
    total_splits = SPLITS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    total_cost = F.col("total")
    min_split_cost = F.lit(MIN_SPLIT_ROWS)
    hot_keys = (
        counts.withColumn("total", F.get(counts.agg(join_costs).scalar(), join_id))
        .withColumn(
            "parts",
            F.ceil(cost / F.greatest(total_cost / total_splits, min_split_cost)),
        )
        .filter("parts > 1")
        .select(*counts.columns, "parts", cost / total_cost)
    )
    for index, key, row_count, lookup_count, num_splits, share in hot_keys.collect():
        # Split each side in proportion to its size to minimize row replication.
        row_splits = round((num_splits * row_count / max(lookup_count, 1)) ** 0.5)
        plan = plans[shuffle_cols[index]]
        plan.shares[key] = share
        plan.row_parts[key] = min(max(row_splits, 1), num_splits)
        plan.lookup_parts[key] = -(-num_splits // plan.row_parts[key])
    return plans


def _lookup_split_count(split_counts: dict[int, int]) -> Column:
    """Return a key's split count. Check ``IN`` first: Spark hashes lists but scans maps."""
    hashes = ", ".join(f"{key}L" for key in split_counts)
    entries = ", ".join(f"{key}L, {count}" for key, count in split_counts.items())
    return F.expr(f"IF(_hash IN ({hashes}), map({entries})[_hash], 1)")


def _salt_and_replicate(
    df: DataFrame,
    join_keys: list[str],
    split_counts: dict[str, dict[int, int]],
    salt_col: str,
):
    """Salt one side of a join and replicate its rows for each salt value of the other side."""
    salt_value = F.pmod(salt(df), _lookup_split_count(split_counts[salt_col])).cast(
        "int"
    )
    df = df.withColumn(salt_col, salt_value)
    for other_col in split_counts.keys() - {salt_col}:
        df = df.withColumn(
            other_col,
            F.explode(
                F.sequence(F.lit(0), _lookup_split_count(split_counts[other_col]) - 1)
            ),
        )
    # An explicit count stops AQE from coalescing partitions that are small only before the join.
    return df.repartition(
        shuffle_partitions(df.sparkSession), *join_keys, *split_counts
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Build a skew-aware inner, left, semi or anti equi-join without triggering a Spark job.

    A lookup within the broadcast threshold is broadcast. Otherwise both sides are reshuffled,
    because adaptive query execution (AQE) only splits skewed partitions when a join does not reuse
    an aggregation's partitioning. AQE relies on input size and cannot detect join fan-out, so if
    both sides may have duplicate keys, pass the plan from ``find_hot_keys`` as ``hot`` to salt them.
    ``also_on`` lists additional join columns that do not affect which keys are hot.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        # Spark's estimates ignore exploded arrays, so without the hint it may pick the wrong side.
        return rows.join(F.broadcast(lookup), [*join_keys, *also_on], how)
    rows, lookup = (
        df.withColumn("_hash", F.xxhash64(*join_keys)) for df in (rows, lookup)
    )
    if rows.select(*join_keys).dtypes != lookup.select(*join_keys).dtypes:
        raise TypeError(
            f"The two sides must have the same types for {', '.join(join_keys)}."
        )
    # Lead with the hash to speed up sorting: Spark compares 8-byte prefixes, which ids often share.
    join_keys = ["_hash", *join_keys, *also_on]
    if hot is None or not hot.row_parts:
        return rows.join(lookup, join_keys, how).drop("_hash")

    row_splits, lookup_splits = hot.row_parts, hot.lookup_parts
    if how != "inner":
        # All matches for a left row must be in one task to determine whether it is unmatched.
        row_splits = {
            key: count * lookup_splits[key] for key, count in row_splits.items()
        }
        lookup_splits = dict.fromkeys(lookup_splits, 1)
    split_counts = {"_row_part": row_splits, "_lookup_part": lookup_splits}
    left = _salt_and_replicate(rows, join_keys, split_counts, "_row_part")
    right = _salt_and_replicate(lookup, join_keys, split_counts, "_lookup_part")
    return left.join(right, [*join_keys, *split_counts], how).drop(
        "_hash", *split_counts
    )


def many_to_many_join(rows: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Detect hot keys with ``find_hot_keys``, then apply an inner ``salted_join``."""
    return salted_join(rows, lookup, on, hot=find_hot_keys(rows, {on: lookup})[on])


def block_join(parquet_df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Inner-join lookups to a Parquet scan whose consecutive rows have few distinct keys.

    ``lookups`` maps each join column to a table with that unique key and one value column. Only the
    distinct keys of each block of rows are joined, and the matches are collected into a small map
    per block. The rows are never sorted and are shuffled at most once, in equal-sized blocks that
    stay co-located and compress well.
    """
    # Block id collisions are harmless: the colliding blocks share a map.
    file_offset = "shiftleft(BIGINT(hash(_metadata.file_name)), 31)"
    blocks = parquet_df.selectExpr(
        "*", f"{file_offset} + _metadata.row_index DIV {BLOCK_ROWS} AS _block"
    )
    rows = blocks
    for key, lookup in lookups.items():
        if fits_broadcast(lookup):
            rows = salted_join(rows, lookup, key)
            continue
        (value_col,) = lookup.drop(key).columns
        matches = salted_join(blocks.select("_block", key).distinct(), lookup, key)
        lookup_map = F.map_from_entries(F.collect_list(F.struct(key, value_col))).alias(
            "_found"
        )
        block_maps = matches.repartition("_block").groupBy("_block").agg(lookup_map)
        rows = (
            rows.join(block_maps.hint("shuffle_hash"), "_block")
            .filter(F.map_contains_key("_found", F.col(key)))
            .withColumn(value_col, F.try_element_at("_found", key))
            .drop("_found")
        )
    return rows.drop("_block")


def clustered_join(
    rows: DataFrame, lookup: DataFrame, on: str, cluster_key: str
) -> DataFrame:
    """Join like ``many_to_many_join``, then range-partition and sort by ``cluster_key``.

    ``cluster_key`` must number the lookup's rows sequentially from 1. Sampling for range bounds
    would run a shuffle join twice, so they are derived from the key counts instead: hot keys get
    partitions in proportion to their cost, and the other keys share the remainder equally.
    """
    if fits_broadcast(lookup):
        return range_partition_and_sort(salted_join(rows, lookup, on), cluster_key)
    hot = find_hot_keys(rows, {on: lookup})[on]
    row_number = F.col(cluster_key)
    join_hash = F.xxhash64(on)
    hot_row = F.when(join_hash.isin(list(hot.shares)), F.struct(row_number, join_hash))
    lookup_count, hot_rows = lookup.agg(F.count("*"), F.collect_list(hot_row)).first()
    hash_counts = Counter(key_hash for _, key_hash in hot_rows)
    hot_shares_sql = "".join(
        f", struct({n}L, {hot.shares[h] / hash_counts[h]}D)" for n, h in hot_rows
    )
    base_share = (1 - sum(hot.shares[key_hash] for key_hash in hash_counts)) / max(
        lookup_count, 1
    )

    def cumulative_share(max_key: Column) -> Column:
        hot_shares = F.filter(
            F.expr(f"array(struct(0L, 0D){hot_shares_sql})"),
            lambda pair: pair.col1 <= max_key,
        )
        return F.aggregate(
            hot_shares, max_key * base_share, lambda acc, pair: acc + pair.col2
        )

    ranges = lookup.withColumns(
        {"_from": cumulative_share(row_number - 1), "_to": cumulative_share(row_number)}
    )
    joined = salted_join(rows, ranges, on, hot=hot)
    salt_fraction = F.pmod(salt(joined), 2**20) / 2**20
    position = F.col("_from") + salt_fraction * (F.col("_to") - F.col("_from"))
    num_partitions = shuffle_partitions(rows.sparkSession)
    partition_id = F.least(
        (position * num_partitions).cast("int"), F.lit(num_partitions - 1)
    )
    partitioned = (
        joined.withColumn("_task", partition_id)
        .drop("_from", "_to")
        .repartitionById(num_partitions, "_task")
    )
    return partitioned.drop("_task").sortWithinPartitions(cluster_key)
