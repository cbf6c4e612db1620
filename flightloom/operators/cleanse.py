"""Split raw feeds into clean and rejected rows.

Validation and deduplication run on raw values, before text is normalised. As a result, ``ready`` is
rejected while ``READY`` is not, and flights ``fl5`` and ``FL5`` are both kept and end up sharing an id.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.feeds import FLIGHTS, Feed
from flightloom.functions.clock import EPOCH
from flightloom.sources.tables import FeedReader

# Flight versions are ranked by departure time descending, nulls first. Ties are broken by the raw
# values of the remaining columns ascending, nulls last.
_DEPARTURE = "scheduled_departure_ts"
_TIE_BREAKERS = [
    column for column in FLIGHTS.columns if column not in ("flight_id", _DEPARTURE)
]
_DEDUP_ORDER = ", ".join(
    [
        f"{_DEPARTURE} DESC NULLS FIRST",
        *(f"{column} NULLS LAST" for column in _TIE_BREAKERS),
    ]
)

# Rank in two stages to handle skew: within salt buckets, then across each bucket's top row, so no
# task has to rank all rows of a hot or null flight id. Leading with the id's hash speeds up the sorts.
_REJECTED_FLIGHTS_SQL = """
    WITH drawn AS (
        SELECT *, xxhash64(flight_id) AS id_hash,
            pmod(xxhash64(spark_partition_id(), {columns}), 4096) AS heat
        FROM {source}
    ), heats AS (
        SELECT *, row_number() OVER (
            PARTITION BY id_hash, flight_id, heat ORDER BY {ranking}) > 1 AS lost_heat
        FROM drawn
    ), finals AS (
        SELECT *, row_number() OVER (
            PARTITION BY id_hash, flight_id, IF(lost_heat, heat, -1)
            ORDER BY {ranking}) > 1 AS lost_final
        FROM heats
    )
    SELECT {columns} FROM finals WHERE lost_heat OR lost_final OR NOT {passes}"""

_REJECTED_ROWS_SQL = "SELECT * FROM (SELECT {columns} FROM {source}) WHERE NOT {passes}"


class CleanFeedProvider(Protocol):
    """A callable returning a feed's clean rows with the given columns (default: all feed columns)."""

    def __call__(self, feed: Feed, *columns: str) -> DataFrame: ...


def passes(feed: Feed, current_year: int | None = None) -> Column:
    """Return the validation predicate for raw rows. It is null if nulls make the result unknown."""
    return F.expr(feed.validity(current_year))


def flatten(raw: DataFrame, feed: Feed) -> DataFrame:
    """Flatten raw rows. Events are exploded to one row per tag, so untagged events are dropped."""
    return raw.selectExpr(*feed.flattening)


def flight_version(required_columns: Sequence[str]) -> Column:
    """Build a sort key struct holding a raw flight's ``required_columns``. The minimum ranks first.

    This turns ranking into a ``min``, which Spark can partially aggregate before the shuffle and keep
    as streaming state. Tie-breakers after the last required column cannot affect its value, so they
    are pruned and never read.
    """
    num_tie_breakers = max(
        (n for n, column in enumerate(_TIE_BREAKERS, 1) if column in required_columns),
        default=0,
    )
    fields = [f"{EPOCH} - {_DEPARTURE} AS earliness", _DEPARTURE]
    for column in _TIE_BREAKERS[:num_tie_breakers]:
        fields += [f"{column} IS NULL AS no_{column}", column]
    return F.expr(f"struct({', '.join(fields)})")


def stored_columns(feed: Feed) -> list[str]:
    """Return the columns of a stored clean table. Flights add the raw id and version for merges."""
    return (
        ["raw_flight_id", *feed.columns, "version"] if feed is FLIGHTS else feed.columns
    )


def clean(
    raw: DataFrame,
    feed: Feed,
    current_year: int | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return a feed's valid rows, normalised. Supports batch and streaming input.

    Only flights are deduplicated: each raw id keeps its valid version with the latest departure.
    ``columns`` is a subset of ``stored_columns``. Selecting fewer makes deduplication cheaper.
    """
    columns = columns or feed.columns
    valid = flatten(raw, feed).filter(passes(feed, current_year))
    if feed is not FLIGHTS:
        return valid.selectExpr(*feed.normalisation(columns))
    # A leading hash key speeds up this sort-based aggregation. Streaming state is keyed by id only.
    hash_keys = [] if raw.isStreaming else [F.xxhash64("flight_id")]
    return (
        valid.groupBy(*hash_keys, "flight_id")
        .agg(F.min(flight_version(columns)).alias("version"))
        .select(
            F.col("flight_id").alias("raw_flight_id"),
            "flight_id",
            "version",
            "version.*",
        )
        .selectExpr(*feed.normalisation(columns))
    )


def clean_unflattened(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return a JSON feed's valid rows, normalised but without exploding tags."""
    return raw.filter(passes(feed)).selectExpr(*feed.normalisation(raw.columns))


def make_clean_feed_provider(
    raw: FeedReader, current_year: int | None = None
) -> CleanFeedProvider:
    """Create a provider that reads a feed on demand and applies ``clean``."""
    return lambda feed, *columns: clean(raw(feed), feed, current_year, columns)


def flight_changes(
    stored: DataFrame, incoming: DataFrame, *preserved_columns: str
) -> DataFrame:
    """Return the clean flights to upsert into ``stored`` from the raw ``incoming`` rows.

    Updates carry over ``preserved_columns`` from the stored row. For inserts those columns are null.
    """
    candidates = clean(incoming, FLIGHTS, columns=stored_columns(FLIGHTS))
    # Semi-join first so that a small batch can be broadcast instead of shuffling the large table.
    existing = stored.select(
        "raw_flight_id", F.col("version").alias("rival"), *preserved_columns
    ).join(candidates, "raw_flight_id", "left_semi")
    joined = candidates.join(existing, "raw_flight_id", "left")
    return joined.filter("rival IS NULL OR version < rival").drop("rival")


def label_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``flight_changes`` output and label each flight ``INSERTED``, ``UPDATED`` or ``UNCHANGED``."""
    values = F.struct(*FLIGHTS.columns)
    unchanged = before.join(changes, "raw_flight_id", "left_anti")
    replaced = before.join(changes, "raw_flight_id", "left_semi")
    joined = changes.join(
        replaced.select("raw_flight_id", values.alias("earlier")),
        "raw_flight_id",
        "left",
    )
    change_type = (
        F.when(F.isnull("earlier"), "INSERTED")
        .when(values.eqNullSafe(F.col("earlier")), "UNCHANGED")
        .otherwise("UPDATED")
    )
    columns = ["raw_flight_id", *FLIGHTS.columns]
    return joined.select(*columns, change_type.alias("change")).unionByName(
        unchanged.select(*columns, F.lit("UNCHANGED").alias("change"))
    )


def rejected_sql(feed: Feed, source: str, current_year: int | None = None) -> str:
    """Build the SQL for ``get_rejected_rows`` and the reject views, reading from relation ``source``."""
    common_args = {"source": source, "passes": feed.validity(current_year)}
    if feed is FLIGHTS:
        return _REJECTED_FLIGHTS_SQL.format(
            columns=", ".join(feed.columns), ranking=_DEDUP_ORDER, **common_args
        )
    return _REJECTED_ROWS_SQL.format(columns=", ".join(feed.flattening), **common_args)


def get_rejected_rows(
    raw: DataFrame, feed: Feed, current_year: int | None = None
) -> DataFrame:
    """Return the rows that fail validation, flattened but otherwise unmodified.

    This is not the complement of ``clean``. A row whose validation result is null is in neither set.
    Flights are also rejected unless they rank first among *all* versions of their id, so when that
    first version is invalid, the highest-ranked valid one is in both sets.
    """
    return raw.sparkSession.sql(rejected_sql(feed, "{raw}", current_year), raw=raw)
