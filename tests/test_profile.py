"""Tests for profiling feeds that are too large for a single task."""

from flightloom.feeds import GATES
from flightloom.operators import profile
from tests.support import assert_same_rows, create_input_df

NUM_ROWS = 50_000


def test_distinct_values_are_distributed_across_tasks(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "gates")
    ids_df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        f"md5(STRING(id)) AS {GATES.columns[0]}"
    )
    ids_df.write.option("parquet.block.size", 2**15).parquet(path)
    rows_in_small_tasks = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        row_count = 0
        for batch in batches:
            row_count += len(batch)
            yield batch
        rows_in_small_tasks.add(row_count if row_count < NUM_ROWS / 10 else 0)

    gates_df = (
        spark.read.schema(GATES.schema)
        .parquet(path)
        .mapInArrow(count_rows, GATES.schema)
    )
    monkeypatch.setattr(profile, "TASK_BYTES", 2**16, raising=False)
    stats_df = profile.profile_feeds(
        lambda f: gates_df if f is GATES else create_input_df(spark, f.table, [])
    )
    non_empty_stats_df = stats_df.filter("distinct_count > 0").select(
        "distinct_count", "top_count"
    )
    assert_same_rows(non_empty_stats_df, [(NUM_ROWS, 1)])
    assert rows_in_small_tasks.value == NUM_ROWS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
