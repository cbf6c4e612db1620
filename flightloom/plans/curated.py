"""Build the star schema and refresh it incrementally with stable surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom import schema
from flightloom.feeds import FLIGHTS, GATES, TURNAROUNDS
from flightloom.operators.cleanse import (
    CleanFeedProvider,
    make_clean_feed_provider,
    flight_changes,
)
from flightloom.operators.frames import union_all
from flightloom.operators.keys import add_surrogate_key
from flightloom.operators.skew import fits_broadcast, many_to_many_join, salted_join
from flightloom.operators.star import (
    StarBuilder,
    build_airport_dimension,
    build_incremental_assignments,
    build_fact_rows,
)
from flightloom.plans.warehouse import RawFeeds
from flightloom.schema import (
    DIM_AIRCRAFT,
    DIM_FLIGHT,
    OPERATIONS,
    Calendar,
    Dimension,
    Fact,
)
from flightloom.session import concurrently, hash_joins, run_concurrently
from flightloom.sources.scratch import job_scratch, materialize
from flightloom.sources.store import Commit, Snapshot, Store


def build_star(
    curated: Store,
    raw: RawFeeds,
    current_year: int,
    tables: Sequence[str] = schema.CURATED_TABLES,
    calendar: Calendar = schema.DEFAULT_CALENDAR,
    staged: CleanFeedProvider | None = None,
) -> Snapshot:
    """Overwrite the curated layer with the given tables, built from one snapshot of the feeds.

    Surrogate keys are regenerated, so all existing tables are replaced or dropped in one commit.
    Pass ``staged`` to reuse clean tables already written from the same ``raw`` snapshot.
    """
    with hash_joins(curated.spark), job_scratch(
        curated.spark
    ), curated.commit() as commit:
        builder = StarBuilder(
            curated.spark,
            staged or make_clean_feed_provider(raw, current_year),
            tables,
            calendar,
        )
        commit.tables.clear()
        concurrently(
            curated.spark,
            lambda name: commit.replace(name, builder.table(name)),
            tables,
        )
        commit.notes = {
            "built_in": commit.number,
            "raw_commit": raw.loads.number,
            "history": raw.history,
            "current_year": current_year,
            "calendar": [calendar.start.isoformat(), calendar.days],
        }
    return curated.snapshot()


def refresh_star(curated: Store, raw: RawFeeds) -> Snapshot:
    """Incrementally apply the rows loaded since the last build or refresh.

    The result matches a full rebuild, except that existing surrogate keys are preserved and new rows
    continue each key sequence. Only changes are written, in one commit that also records the raw
    layer's high-water mark, so a refresh is idempotent and safe to restart.
    """
    with hash_joins(curated.spark), job_scratch(
        curated.spark
    ), curated.commit() as commit:
        is_complete = all(name in commit for name in schema.CURATED_TABLES)
        if not is_complete or commit.notes["history"] != raw.history:
            raise ValueError(
                "A refresh needs a complete star built from the same feed history."
            )
        if raw.loads.number > commit.notes["raw_commit"]:
            _IncrementalRefresh(commit, raw).run()
            commit.notes["raw_commit"] = raw.loads.number
    return curated.snapshot()


def _unmatched_table_name(fact: Fact) -> str:
    return f"unmatched_{fact.name}"


class _IncrementalRefresh:
    """A single incremental refresh that updates the dimensions and then the facts.

    Raw tables are append-only, and a flight keeps its surrogate and natural keys across versions, so
    three fact tables are append-only too. Only operations depend on the flight version and are upserted.

    Events, maintenance, gates and turnarounds are fully scanned only by the first refresh after a
    build, which persists the state that later refreshes need.
    """

    def __init__(self, commit: Commit, raw: RawFeeds):
        start, days = commit.notes["calendar"]
        self.calendar = Calendar(date.fromisoformat(start), days)
        self.commit = commit
        self.arrived = raw.loaded_since(commit.notes["raw_commit"])
        self.new_rows = make_clean_feed_provider(
            self.arrived, commit.notes["current_year"]
        )
        self.all_rows = make_clean_feed_provider(raw, commit.notes["current_year"])
        previous_raw = RawFeeds(raw.loads.store.snapshot(commit.notes["raw_commit"]))
        self.earlier_rows = make_clean_feed_provider(
            previous_raw, commit.notes["current_year"]
        )
        self.added: dict[Dimension, DataFrame] = {}
        self.changed_flights: DataFrame | None = None

    def run(self) -> None:
        spark = self.commit.store.spark
        self.added, *_ = run_concurrently(
            spark,
            partial(
                concurrently,
                spark,
                self._update_dimension,
                schema.KEYED_DIMENSIONS.values(),
            ),
            partial(self._note_unmatched, schema.DISRUPTIONS),
            partial(self._note_unmatched, schema.CLEARANCES),
            self._note_ground_airports,
        )
        fact_updates = (
            partial(self._update_fact, fact) for fact in schema.FACTS.values()
        )
        run_concurrently(spark, *fact_updates, self._replace_airports)

    def _with_new_keys(self, dimension: Dimension, df: DataFrame) -> DataFrame:
        (max_key,) = (
            self.commit.base.read(dimension.name).agg(F.max(dimension.key)).first()
        )
        return add_surrogate_key(df, dimension.key, start=(max_key or 0) + 1)

    def _update_dimension(self, dimension: Dimension) -> DataFrame:
        """Write a dimension's changes and return the inserted rows."""
        if dimension is DIM_FLIGHT:
            return self._merge_flights()
        new_df = self.new_rows(dimension.feed, *dimension.feed_columns)
        return self.commit.append(
            dimension.name, self._with_new_keys(dimension, new_df)
        )

    def _merge_flights(self) -> DataFrame:
        key = DIM_FLIGHT.key
        existing = self.commit.base.read(schema.KEYED_FLIGHTS)
        changes = materialize(
            flight_changes(existing, self.arrived(FLIGHTS), key), "flight-changes"
        )
        inserted = self._with_new_keys(
            DIM_FLIGHT, changes.filter(F.isnull(key)).drop(key)
        )
        self.changed_flights = inserted.unionByName(changes.dropna(subset=key))
        self.commit.upsert(schema.KEYED_FLIGHTS, self.changed_flights, [key])
        self.commit.upsert(
            DIM_FLIGHT.name, self.changed_flights.select(*DIM_FLIGHT.columns), [key]
        )
        return inserted

    def _note_ground_airports(self) -> None:
        table_exists = schema.GROUND_AIRPORTS in self.commit
        read_unprocessed = self.new_rows if table_exists else self.all_rows
        existing = self.commit.read(schema.GROUND_AIRPORTS, "airport_code string")
        codes = union_all(
            [
                existing,
                *(
                    read_unprocessed(feed, "airport_code")
                    for feed in (GATES, TURNAROUNDS)
                ),
            ]
        )
        self.commit.replace(schema.GROUND_AIRPORTS, codes.distinct())

    def _replace_airports(self) -> None:
        """Rebuild the airport dimension, since a flight update may remove an airport's last reference."""
        flights, ground_airports = map(
            self.commit.read, (DIM_FLIGHT.name, schema.GROUND_AIRPORTS)
        )
        self.commit.replace(
            schema.DIM_AIRPORT, build_airport_dimension(flights, ground_airports)
        )

    def _link(
        self, fact: Fact, df: DataFrame, dim_keys: dict[Dimension, DataFrame]
    ) -> DataFrame:
        return build_fact_rows(fact, df, dim_keys, self.calendar).select(*fact.columns)

    def _update_fact(self, fact: Fact) -> None:
        if fact is OPERATIONS:
            self._replace_operations()
        elif fact is schema.ASSIGNMENTS:
            inserted = self.commit.append(fact.name, self._gained_assignments())
            counts = inserted.groupBy("crew_key").agg(F.count("*").alias("fact_rows"))
            self.commit.append(schema.CREW_FACT_COUNTS, counts)
        else:
            self.commit.append(fact.name, self._gained_facts(fact), fact.cluster_by)

    def _note_unmatched(self, fact: Fact) -> None:
        """Persist rows of a single-dimension fact whose natural key was unknown before this refresh."""
        (dimension,) = fact.dimensions
        read_unprocessed = (
            self.new_rows
            if _unmatched_table_name(fact) in self.commit
            else self.all_rows
        )
        df = read_unprocessed(fact.feed, *fact.feed_columns)
        natural_id = dimension.natural_id
        existing_ids = self.commit.base.read(dimension.name).select(natural_id)
        self.commit.append(
            _unmatched_table_name(fact),
            salted_join(df, existing_ids, natural_id, "anti"),
        )

    def _gained_facts(self, fact: Fact) -> DataFrame:
        """Return the rows to append to a single-dimension fact table without rescanning its feed.

        Early-arriving facts are held in a small unmatched table until their natural key appears in
        the dimension. When an existing natural key gets an additional surrogate key, the fact rows
        of its first surrogate key are copied to the new one.
        """
        (dimension,) = fact.dimensions
        key = dimension.key
        natural_id = dimension.natural_id
        existing = self.commit.base.read(dimension.name)
        added = self.added[dimension]
        new_df = self.new_rows(fact.feed, *fact.feed_columns)
        if added.isEmpty():
            return self._link(fact, new_df, {dimension: existing})

        matched_by_id = existing.join(added, natural_id, "semi").groupBy(natural_id)
        first_keys = matched_by_id.agg(F.min(key).alias("first_key"))
        added = added.select(key, natural_id).join(first_keys, natural_id, "left")
        added = materialize(added, "added-keys")
        new_id_keys = added.filter("first_key IS NULL")
        additional_keys = materialize(
            added.filter("first_key IS NOT NULL"), "further-keys"
        )
        existing_id_keys = union_all(
            df.select(key, natural_id) for df in (existing, additional_keys)
        )
        fact_dfs = run_concurrently(
            self.commit.store.spark,
            partial(self._link, fact, new_df, {dimension: existing_id_keys}),
            partial(
                self._link,
                fact,
                self.commit.read(_unmatched_table_name(fact)),
                {dimension: new_id_keys},
            ),
        )
        min_key, max_key = additional_keys.agg(
            F.min("first_key"), F.max("first_key")
        ).first()
        if min_key is not None:
            existing_facts = self.commit.base.read(fact.name).filter(
                F.col(key).between(min_key, max_key)
            )
            source_facts = existing_facts.withColumnRenamed(key, "first_key")
            copied_facts = many_to_many_join(
                source_facts, additional_keys.select("first_key", key), "first_key"
            )
            fact_dfs.append(copied_facts.select(*fact.columns))
        return materialize(union_all(fact_dfs), "gained-facts")

    def _gained_assignments(self) -> DataFrame:
        """Return fact rows for any assignment with a new key, and new assignments with only existing keys.

        Each new assignment gives its crew member a new surrogate key, which joins to all their
        previous assignments. If the new ids can be broadcast, previous assignments are prefiltered
        in one scan so that non-matching rows are never shuffled.
        """
        fact = schema.ASSIGNMENTS
        previous_df = self.earlier_rows(fact.feed, *fact.feed_columns)
        id_flags = {
            d: self.added[d]
            .select(d.natural_id)
            .distinct()
            .withColumn(d.name, F.lit(True))
            for d in fact.dimensions
        }
        if all(map(fits_broadcast, id_flags.values())):
            for dimension, flags_df in id_flags.items():
                previous_df = salted_join(
                    previous_df, flags_df, dimension.natural_id, "left"
                )
            previous_df = materialize(
                previous_df.filter(F.coalesce(*(d.name for d in id_flags))), "matches"
            )
        existing_dims = {
            dimension: self.commit.base.read(dimension.name)
            for dimension in fact.dimensions
        }
        return build_incremental_assignments(
            previous_df, self.new_rows(fact.feed), existing_dims, self.added
        )

    def _replace_operations(self) -> None:
        """Recompute operations for each flight id with a new version or a new aircraft dimension row."""
        flights = self.commit.read(schema.KEYED_FLIGHTS)
        aircraft_matches = salted_join(
            flights, self.added[DIM_AIRCRAFT], "aircraft_id", "left_semi"
        )
        flight_ids = union_all(
            df.select("flight_id") for df in (self.changed_flights, aircraft_matches)
        )
        flight_ids = self.commit.append(schema.CHANGED_FLIGHTS, flight_ids.distinct())
        matched = flights.join(flight_ids, "flight_id", "left_semi")
        affected = materialize(
            matched.select(DIM_FLIGHT.key, *FLIGHTS.columns), "affected-flights"
        )
        dim_keys = {
            DIM_FLIGHT: affected,
            DIM_AIRCRAFT: self.commit.read(DIM_AIRCRAFT.name),
        }
        self.commit.upsert(
            OPERATIONS.name,
            self._link(OPERATIONS, affected, dim_keys),
            [DIM_FLIGHT.key],
            OPERATIONS.cluster_by,
            also_remove=affected,
        )
