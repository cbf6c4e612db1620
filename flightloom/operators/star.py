"""Build the star schema's dimension and fact tables from the cleansed feeds.

No feed has a unique key, and the joins do not deduplicate. A duplicated aircraft record gets two
surrogate keys and doubles its fact rows, which the grain check reports. Ids are not normalized
beyond cleansing, so a lower-case or padded reference will not match.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom import schema
from flightloom.feeds import CREW, FLIGHTS, GATES, TURNAROUNDS, Feed
from flightloom.functions.punctuality import delay_or_zero
from flightloom.operators.cleanse import CleanFeedProvider, stored_columns
from flightloom.operators.crew import crew_fact_counts
from flightloom.operators.frames import union_all
from flightloom.operators.keys import add_surrogate_key
from flightloom.operators.skew import (
    HotKeys,
    repartition_if_small,
    block_join,
    range_partition_and_sort,
    clustered_join,
    fits_broadcast,
    find_hot_keys,
    salted_join,
)
from flightloom.schema import (
    DEFAULT_CALENDAR,
    DIM_CREW,
    DIM_FLIGHT,
    Calendar,
    Dimension,
    Fact,
)
from flightloom.session import concurrently
from flightloom.sources.tables import TableReader

_ROUTE_COLUMNS = ("origin_airport", "destination_airport")


def build_date_dimension(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per calendar day, with ``date_key`` starting at 1."""
    day = F.date_add(
        F.lit(calendar.start.isoformat()).cast("date"), F.col("id").cast("int")
    )
    return spark.range(calendar.days, numPartitions=1).select(
        (F.col("id") + 1).alias("date_key"),
        day.alias("flight_date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.day(day).alias("day"),
    )


def build_airport_dimension(flights: DataFrame, *ground_feeds: DataFrame) -> DataFrame:
    """Return the distinct airport codes, including null, from flight, gate and turnaround feeds."""
    route_airports = F.explode(F.array(*_ROUTE_COLUMNS)).alias("airport_code")
    ground_airports = (df.select("airport_code") for df in ground_feeds)
    return union_all([flights.select(route_airports), *ground_airports]).distinct()


def _prepare_fact_rows(fact: Fact, df: DataFrame, calendar: Calendar) -> DataFrame:
    """Prepare fact rows for surrogate key lookup. ``date_key`` is computed without a join."""
    if fact is schema.OPERATIONS:
        start_date = F.lit(calendar.start.isoformat()).cast("date")
        date_key = (
            F.datediff(F.col("scheduled_departure_ts").cast("date"), start_date) + 1
        )
        df = df.filter(date_key.between(1, calendar.days)).withColumn(
            "date_key", date_key
        )
    elif fact is schema.DISRUPTIONS:
        df = df.withColumn("delay_minutes", delay_or_zero())
    return df.select(*fact.unkeyed_columns)


def _join_dimension_keys(
    df: DataFrame, dim_keys: DataFrame, on: str, hot: HotKeys, *also_on: str
) -> DataFrame:
    if on == DIM_CREW.natural_id and not fits_broadcast(dim_keys):
        # A sort-merge join keeps each crew member's fact rows contiguous.
        dim_keys = dim_keys.hint("merge")
    return salted_join(df, dim_keys, on, hot=hot, also_on=also_on)


def build_fact_rows(
    fact: Fact,
    df: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build fact rows from a cleansed feed, with the declared columns followed by the natural ids.

    Dimensions are joined in the order given, so any dimension that causes fan-out should come last.
    Hot keys for all joins are detected in a single pass over the input.
    """
    prepared = _prepare_fact_rows(fact, df, calendar)
    joined = repartition_if_small(prepared) if fact is schema.ASSIGNMENTS else prepared
    lookups = {
        d.natural_id: table.select(d.key, d.natural_id)
        for d, table in dimensions.items()
    }
    for natural_id, hot in find_hot_keys(prepared, lookups).items():
        joined = _join_dimension_keys(joined, lookups[natural_id], natural_id, hot)
    cast_exprs = (
        f"CAST({field.name} AS {field.type}) AS {field.name}" for field in fact.fields
    )
    return joined.selectExpr(*cast_exprs, *fact.natural_ids)


def build_incremental_assignments(
    existing_assignments: DataFrame,
    new_assignments: DataFrame,
    existing_keys: Mapping[Dimension, DataFrame],
    new_keys: Mapping[Dimension, DataFrame],
) -> DataFrame:
    """Build the crew fact rows that involve a new assignment or a new dimension key.

    Each dimension is joined once. New assignment-flight pairs join to all of the crew member's keys
    and existing pairs only to the new ones, so the existing m * n fact rows are never recomputed.
    """

    def union_with_flag(
        existing_df: DataFrame, new_df: DataFrame, flag_col: str, *columns: str
    ) -> DataFrame:
        inputs = ((existing_df, False), (new_df, True))
        return union_all(
            df.select(*columns, F.lit(is_new).alias(flag_col)) for df, is_new in inputs
        )

    fact = schema.ASSIGNMENTS
    assignments = union_with_flag(
        existing_assignments, new_assignments, "_new_duty", *fact.unkeyed_columns
    )
    flights, crew = (
        union_with_flag(existing_keys[d], new_keys[d], "_new_key", d.key, d.natural_id)
        for d in (DIM_FLIGHT, DIM_CREW)
    )
    new_pair_flag = F.explode(F.expr("IF(_new_key, array(true, false), array(true))"))
    crew = crew.withColumn("_new_pair", new_pair_flag).drop("_new_key")
    hot = find_hot_keys(assignments, {"flight_id": flights, "crew_id": crew})
    pairs = (
        _join_dimension_keys(
            repartition_if_small(assignments), flights, "flight_id", hot["flight_id"]
        )
        .withColumn("_new_pair", F.expr("_new_duty OR _new_key"))
        .drop("flight_id", "_new_duty", "_new_key")
    )
    return _join_dimension_keys(
        pairs, crew, "crew_id", hot["crew_id"], "_new_pair"
    ).select(*fact.columns)


def with_flight_id(facts: DataFrame, dim_flight: DataFrame) -> DataFrame:
    """Add ``flight_id`` by joining to the flight dimension on ``flight_key``."""
    return salted_join(
        facts, dim_flight.select("flight_key", "flight_id"), "flight_key"
    )


def with_natural_ids(fact: Fact, read_table: TableReader) -> DataFrame:
    """Read a fact table and append the natural id for each surrogate key.

    A crew member's m * n fact rows are stored contiguously and contain only m + n distinct keys,
    so they are resolved with ``block_join``.
    """
    df = read_table(fact.name)
    lookups = {
        d.key: read_table(d.name).select(d.key, d.natural_id) for d in fact.dimensions
    }
    if fact is schema.ASSIGNMENTS:
        df = block_join(df, lookups)
    else:
        for key, lookup in lookups.items():
            df = salted_join(df, lookup, key)
    return df.select(*fact.columns, *fact.natural_ids)


def _get_referenced_dimensions(table: str) -> tuple[Dimension, ...]:
    """Return the dimensions whose surrogate keys appear in a curated table."""
    if table in schema.FACTS:
        return schema.FACTS[table].dimensions
    support_tables = {
        schema.KEYED_FLIGHTS: DIM_FLIGHT,
        schema.CREW_FACT_COUNTS: DIM_CREW,
    }
    dimension = (schema.KEYED_DIMENSIONS | support_tables).get(table)
    return (dimension,) if dimension else ()


def _get_required_columns(dimension: Dimension, tables: Collection[str]) -> list[str]:
    """Return only the columns of a dimension's feed that are needed to build ``tables``."""
    if dimension is DIM_FLIGHT and schema.KEYED_FLIGHTS in tables:
        return stored_columns(FLIGHTS)
    required = (
        set(dimension.feed_columns)
        if dimension.name in tables
        else {dimension.natural_id}
    )
    if dimension is DIM_FLIGHT and schema.OPERATIONS.name in tables:
        required.update(schema.OPERATIONS.feed_columns)
    return [column for column in dimension.feed.columns if column in required]


class StarBuilder:
    """Builder for a set of curated ``tables`` with consistent surrogate keys.

    The required keys are assigned eagerly on construction. The tables are evaluated lazily.
    """

    def __init__(
        self,
        spark: SparkSession,
        clean: CleanFeedProvider,
        tables: Collection[str] = schema.CURATED_TABLES,
        calendar: Calendar = DEFAULT_CALENDAR,
    ):
        def assign_keys(dimension: Dimension) -> DataFrame:
            columns = _get_required_columns(dimension, tables)
            return add_surrogate_key(clean(dimension.feed, *columns), dimension.key)

        self._spark = spark
        self._source = clean
        self._calendar = calendar
        self._keyed = concurrently(
            spark,
            assign_keys,
            {d for table in tables for d in _get_referenced_dimensions(table)},
        )

    def _clean(self, feed: Feed, *columns: str) -> DataFrame:
        """Return a cleansed feed, reusing keyed flights so their versions are ranked only once."""
        columns = columns or feed.columns
        keyed_flights = self._keyed.get(DIM_FLIGHT)
        if (
            feed is FLIGHTS
            and keyed_flights is not None
            and set(columns) <= set(keyed_flights.columns)
        ):
            return keyed_flights.select(*columns)
        return self._source(feed, *columns)

    def keys(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's surrogate keys and natural ids."""
        return self._keyed[dimension].select(dimension.key, dimension.natural_id)

    def facts(self, fact: Fact) -> DataFrame:
        """Return fact rows with their natural ids, as produced by ``build_fact_rows``."""
        dimensions = {
            dimension: self._keyed[dimension] for dimension in fact.dimensions
        }
        df = self._clean(fact.feed, *fact.feed_columns)
        return build_fact_rows(fact, df, dimensions, self._calendar)

    def _laid_out(self, fact: Fact) -> DataFrame:
        if fact is schema.DISRUPTIONS:
            prepared = _prepare_fact_rows(
                fact, self._clean(fact.feed, *fact.feed_columns), self._calendar
            )
            joined = clustered_join(
                prepared, self.keys(DIM_FLIGHT), "flight_id", fact.cluster_by
            )
            return joined.select(*fact.columns)
        df = self.facts(fact).select(*fact.columns)
        return range_partition_and_sort(df, fact.cluster_by) if fact.cluster_by else df

    def table(self, name: str) -> DataFrame:
        """Return a curated table with the columns and sort order used for storage."""
        match name:
            case schema.DIM_AIRPORT:
                flights = self._clean(FLIGHTS, *_ROUTE_COLUMNS)
                return build_airport_dimension(
                    flights, self._clean(GATES), self._clean(TURNAROUNDS)
                )
            case schema.DIM_DATE:
                return build_date_dimension(self._spark, self._calendar)
            case schema.KEYED_FLIGHTS:
                return self._keyed[DIM_FLIGHT]
            case schema.CREW_FACT_COUNTS:
                flights = self._clean(FLIGHTS, "flight_id")
                return crew_fact_counts(
                    self._clean(CREW), flights, self._keyed[DIM_CREW]
                )
        if fact := schema.FACTS.get(name):
            return self._laid_out(fact)
        dimension = schema.KEYED_DIMENSIONS[name]
        return self._keyed[dimension].select(*dimension.columns)


def build_natural_key_star(
    clean: CleanFeedProvider, calendar: Calendar = DEFAULT_CALENDAR
) -> TableReader:
    """Return a reader for facts and keyed dimensions with natural ids in place of surrogate keys.

    A report that inner-joins each fact to each of its dimensions once gets the same result as on
    the stored star schema, because that join performs the matching. This lets ad hoc reports skip
    surrogate key generation and one join per key.
    """

    def read_table(name: str) -> DataFrame:
        if fact := schema.FACTS.get(name):
            rename_map = {
                dimension.natural_id: dimension.key for dimension in fact.dimensions
            }
            df = clean(fact.feed, *fact.feed_columns)
            return _prepare_fact_rows(fact, df, calendar).withColumnsRenamed(rename_map)
        dimension = schema.KEYED_DIMENSIONS[name]
        df = clean(dimension.feed, *dimension.feed_columns)
        return df.withColumn(dimension.key, F.col(dimension.natural_id))

    return read_table
