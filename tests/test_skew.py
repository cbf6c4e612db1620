"""Test correctness and task balance on skewed data, where a third of all rows share one key."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from flightloom.feeds import FLIGHTS
from flightloom.operators import cleanse
from flightloom.operators.crew import distinct_flights, flights_handled
from flightloom.operators.frames import repeat_rows
from flightloom.operators.keys import add_surrogate_key
from flightloom.operators.skew import (
    block_join,
    clustered_join,
    find_hot_keys,
    salted_join,
)
from flightloom.operators.star import build_fact_rows, with_natural_ids
from flightloom.schema import (
    ASSIGNMENTS,
    CLEARANCES,
    DIM_AIRCRAFT,
    DIM_FLIGHT,
    OPERATIONS,
)
from flightloom.session import session_settings
from tests.support import assert_same_rows, parse_ts, create_df, create_input_df

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def fixed_partitions(spark, no_broadcast):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def create_skewed_df(spark, hot_key="0"):
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key", "id"
    )


def get_hot_key_splits(df, lookup_df):
    return find_hot_keys(df, {"key": lookup_df})["key"]


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_salted_join_matches_plain_join(spark, how, hot):
    df = create_skewed_df(spark, hot)
    lookup_df = spark.range(NUM_ROWS).selectExpr("id DIV 2 AS key", "id AS value")
    expected = df.join(lookup_df, "key", how).collect()
    for splits in (None, get_hot_key_splits(df, lookup_df)):
        assert_same_rows(salted_join(df, lookup_df, "key", how, splits), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_emits_each_pair_once_when_both_sides_are_skewed(spark, how):
    df = create_skewed_df(spark).filter("id < 600")
    lookup_df = df.filter("id < 400").withColumnRenamed("id", "value")
    joined_df = salted_join(
        df, lookup_df, "key", how, get_hot_key_splits(df, lookup_df)
    )
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert get_max_partition_fraction(joined_df) < 1 / 4


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_salted_join_splits_hot_key_across_partitions(spark, hot):
    df = create_skewed_df(spark, hot)
    lookup_df = spark.range(NUM_ROWS).selectExpr("id AS key", "id AS value")
    assert get_max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
    splits = get_hot_key_splits(df, lookup_df)
    assert (
        get_max_partition_fraction(salted_join(df, lookup_df, "key", "left", splits))
        < 1 / 4
    )


def test_aqe_splits_skewed_join_with_aggregate_when_key_counts_are_omitted(spark):
    df = create_skewed_df(spark)
    lookup_df = create_skewed_df(spark).groupBy("key").count()
    scaled_down_settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }

    def measure_skew(joined_df):
        return get_max_partition_fraction(joined_df.filter("id + count > 0"))

    with session_settings(spark, scaled_down_settings):
        assert measure_skew(df.join(lookup_df, "key")) > 1 / 3
        assert measure_skew(salted_join(df, lookup_df, "key")) < 1 / 4


def test_all_hot_keys_are_split_when_there_are_many(spark):
    df = spark.range(NUM_ROWS).selectExpr("id % 100 AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert len(get_hot_key_splits(df, df.distinct()).row_parts) == 100


@pytest.mark.parametrize("fact", [OPERATIONS, CLEARANCES], ids=lambda fact: fact.name)
def test_hot_aircraft_id_does_not_skew_fact_partitions(spark, fact):
    aircraft_df = create_skewed_df(spark).selectExpr(
        "id AS aircraft_key", "STRING(key) AS aircraft_id"
    )
    timestamp = F.lit("2025-01-01 08:00").cast("timestamp_ntz")
    ts_columns = dict.fromkeys(
        ["scheduled_departure_ts", "scheduled_arrival_ts", "clearance_ts"], timestamp
    )
    flights_df = spark.range(3000).selectExpr(
        "id AS flight_key",
        "STRING(id) AS flight_id",
        "STRING(id DIV 5) AS aircraft_id",
        "'CLEARED' AS status",
    )
    dims = {DIM_FLIGHT: flights_df, DIM_AIRCRAFT: aircraft_df}
    facts_df = build_fact_rows(
        fact, flights_df.withColumns(ts_columns), {d: dims[d] for d in fact.dimensions}
    )
    assert (
        facts_df.count() == 5 * (NUM_ROWS // 3 + 400)
        and get_max_partition_fraction(facts_df) < 1 / 4
    )


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    counts = [("hot", 1_500_001), ("exact", 100_000), (None, 1)]
    repeated_df = repeat_rows(create_df(spark, "name string, n bigint", counts), "n")
    assert_same_rows(repeated_df.groupBy("name").count(), counts)
    assert get_max_partition_fraction(repeated_df) < 1 / 4


def test_surrogate_keys_follow_sort_order_regardless_of_partitioning(spark):
    values = [("b", 1), (None, 1), ("a", None), ("é", 0), ("a", 2), ("a", 2), ("Z", 9)]
    sorted_values = [
        ("Z", 9),
        ("a", 2),
        ("a", 2),
        ("a", None),
        ("b", 1),
        ("é", 0),
        (None, 1),
    ]
    for num_partitions in (1, 5):
        df = create_df(spark, "name string, n int", values).repartition(num_partitions)
        keyed_df = add_surrogate_key(df, "key", ["name", "n"], start=10)
        assert_same_rows(
            keyed_df, [(key, *row) for key, row in enumerate(sorted_values, 10)]
        )


@pytest.mark.parametrize("order_by", [[], ["key"]])
def test_surrogate_keys_are_contiguous_and_duplicates_do_not_cause_skew(
    spark, order_by
):
    df = create_skewed_df(spark).filter("id >= 6000").select("key")
    keyed_df = add_surrogate_key(df, "number", order_by)
    assert_same_rows(
        keyed_df.select("number"), [(n + 1,) for n in range(NUM_ROWS - 6000)]
    )
    rows_per_file = keyed_df.groupBy(F.input_file_name()).count().collect()
    assert max(count for _, count in rows_per_file) < (NUM_ROWS - 6000) / 4


@pytest.mark.parametrize("bounds", ["sampled", "counted"])
def test_clustered_file_key_ranges_overlap_only_at_boundaries(spark, store, bounds):
    df = create_skewed_df(spark, "9000").withColumnRenamed("key", "name")
    lookup_df = spark.range(NUM_ROWS + 10_000).selectExpr(
        "id + 1 AS key", f"id % {NUM_ROWS} AS name"
    )
    with store.commit() as commit:
        if bounds == "sampled":
            commit.replace("facts", df.join(lookup_df, "name"), cluster_by="key")
        else:
            commit.replace("facts", clustered_join(df, lookup_df, "name", "key"))
    stored_df = store.read("facts")
    file_stats_df = stored_df.groupBy(F.input_file_name()).agg(
        F.min("key"), F.max("key"), F.count("*")
    )
    ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert (
        len(ranges) == 8
        and max(count for _, _, count in ranges) < stored_df.count() / 4
    )
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))
    assert_same_rows(stored_df, df.join(lookup_df, "name"))


def test_flight_deduplication_keeps_one_row_and_rejects_the_rest(spark):
    flight = {
        "flight_id": "FL1",
        "aircraft_id": "AC1",
        "scheduled_departure_ts": parse_ts("2025-01-01 08:00"),
        "scheduled_arrival_ts": parse_ts("2025-01-01 09:00"),
    }
    duplicates_df = create_input_df(spark, FLIGHTS.table, [flight] * 1000).repartition(
        16
    )
    assert cleanse.get_rejected_rows(duplicates_df, FLIGHTS).count() == 999
    assert cleanse.clean(duplicates_df, FLIGHTS).count() == 1


def test_crew_workload_avoids_join_explosion_on_hot_crew_id(spark):
    num_assignments = 300_000
    crew_df = spark.range(num_assignments).selectExpr(
        "'CR1' AS crew_id", "STRING(id DIV 2) AS flight_id"
    )
    flights_df = spark.range(100_000).selectExpr("STRING(id) AS flight_id")
    assert_same_rows(
        flights_handled(crew_df, flights_df), [("CR1", num_assignments * 200_000)]
    )
    dim_crew_df = spark.range(num_assignments).selectExpr(
        "id AS crew_key", "'CR1' AS crew_id"
    )
    counts_df = (
        distinct_flights(crew_df, flights_df, dim_crew_df)
        .groupBy("distinct_flights")
        .count()
    )
    assert_same_rows(counts_df, [(100_000, num_assignments)])


def get_shuffle_row_counts(plan) -> list[int]:
    """Return the number of rows written by each shuffle in an executed plan."""
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    counts = [count for child in children for count in get_shuffle_row_counts(child)]
    if plan.nodeName() == "Exchange":
        counts.append(plan.metrics().apply("shuffleRecordsWritten").value())
    return counts


def test_natural_id_lookup_shuffles_stored_crew_facts_only_once(spark, store):
    duties_df = spark.range(1600).selectExpr(
        "id AS flight_key",
        "STRING(id) AS flight_id",
        "id + 1 AS crew_key",
        "STRING(id % 80) AS crew_id",
        "TIMESTAMP_NTZ '2025-01-01 08:00' AS duty_start_ts",
        "TIMESTAMP_NTZ '2025-01-01 09:00' AS duty_end_ts",
    )
    facts_df = build_fact_rows(
        ASSIGNMENTS, duties_df, dict.fromkeys(ASSIGNMENTS.dimensions, duties_df)
    )
    with store.commit() as commit:
        commit.replace(ASSIGNMENTS.name, facts_df.select(*ASSIGNMENTS.columns))
        for dimension in ASSIGNMENTS.dimensions:
            commit.replace(dimension.name, duties_df)
    resolved_df = with_natural_ids(ASSIGNMENTS, store.read)
    assert_same_rows(resolved_df, facts_df)
    *other_counts, max_count = sorted(
        get_shuffle_row_counts(resolved_df._jdf.queryExecution().executedPlan())
    )
    assert max_count == 80 * 20 * 20 and max(other_counts) < max_count / 4


@pytest.mark.parametrize("threshold", ["-1", "1k", "10m"])
def test_block_join_matches_plain_joins(spark, store, threshold):
    with store.commit() as commit:
        commit.replace(
            "rows",
            create_skewed_df(spark, "NULL").selectExpr("key DIV 9 AS a", "id % 7 AS b"),
        )
    df = store.read("rows")
    small_df = spark.range(5).selectExpr("id AS b", "nullif(id, 2) AS value")
    large_df = spark.range(2000).selectExpr("id AS a", "STRING(id) AS name")
    expected_df = df.join(small_df, "b").join(large_df, "a")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_same_rows(
            block_join(df, {"b": small_df, "a": large_df}).select(expected_df.columns),
            expected_df,
        )
