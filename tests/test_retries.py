"""Test that results are unchanged when tasks fail midway and are retried, as on executor loss."""

import pytest
from pyspark import TaskContext

from flightloom.operators.keys import add_surrogate_key
from flightloom.operators.skew import many_to_many_join
from tests.support import assert_same_rows

NUM_ROWS = 12_000
EXPECTED = [(0 if i % 3 == 0 else i, i) for i in range(NUM_ROWS)]


@pytest.fixture
def flaky_rows(spark):
    """Return a DataFrame whose tasks fail midway, then emit all rows in a different order on retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise OSError("simulated loss")
            yield batch[::-1]

    df = spark.range(NUM_ROWS, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    return df.mapInPandas(fail_first_attempt, df.schema)


def test_surrogate_keys_are_unique_and_stable(flaky_rows):
    keyed_df = add_surrogate_key(flaky_rows, "number")
    assert_same_rows(keyed_df.select("number"), [(i + 1,) for i in range(NUM_ROWS)])
    assert_same_rows(keyed_df.drop("number"), EXPECTED)
    assert_same_rows(keyed_df.repartition(5), keyed_df)


def test_salted_join_into_clustered_table_writes_each_row_exactly_once(
    spark, store, flaky_rows, no_broadcast
):
    joined_df = many_to_many_join(flaky_rows, spark.range(NUM_ROWS).toDF("key"), "key")
    with store.commit() as commit:
        commit.append("facts", joined_df, cluster_by="key")
    assert_same_rows(store.read("facts"), EXPECTED)
