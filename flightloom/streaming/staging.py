"""Streaming updates to the staging layer and its audit log."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.feeds import FLIGHTS, Feed
from flightloom.operators import audit, cleanse
from flightloom.operators.frames import union_all
from flightloom.schema import AUDIT_TABLE
from flightloom.sources.scratch import materialize
from flightloom.sources.store import Commit, Store
from flightloom.streaming.cycles import REFRESH_INTERVAL, start_commit_stream
from flightloom.streaming.recall import PartitionedHistory

AUDIT_BUCKETS = 4096
"""Number of hash partitions. Flight IDs differing only in their last four characters share one."""

_LATEST_AUDIT = "latest_audit"


def start_cleansing_stream(
    target: Store,
    raw_stream: DataFrame,
    feed: Feed,
    current_year: int | None = None,
    every: timedelta | None = REFRESH_INTERVAL,
    extend: bool = False,
) -> StreamingQuery:
    """Start a stream that applies the batch cleansing rules and updates a feed's clean table.

    Seven feeds are stateless and append their new clean rows. For flights, the state store holds
    the best version so far of each raw ID, and each micro-batch upserts only the affected IDs. The
    first micro-batch overwrites the table, unless ``extend`` is set to continue from a batch build.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.notes["current_year"] = current_year
        if commit.notes["cycle"] == 0 and not extend:
            commit.replace(feed.clean_table, batch_df)
        elif feed is FLIGHTS:
            commit.upsert(feed.clean_table, batch_df, ["raw_flight_id"])
        else:
            commit.append(feed.clean_table, batch_df)

    clean_stream = cleanse.clean(
        raw_stream, feed, current_year, cleanse.stored_columns(feed)
    )
    return start_commit_stream(target, clean_stream, process_batch, every)


def start_audit_stream(
    audit_store: Store,
    raw_flights: DataFrame,
    every: timedelta | None = REFRESH_INTERVAL,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Start appending cumulative flight counts to the audit log for each non-empty micro-batch.

    Counts are incremental. Each micro-batch looks up the previous summaries of the affected IDs and
    applies the delta to the previous totals, so all three counts describe the same input.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        bucket = F.pmod(
            F.hash(F.left("flight_id", F.length("flight_id") - 4)), AUDIT_BUCKETS
        )
        history = PartitionedHistory(commit, audit.summarise_versions(batch_df), bucket)
        if history.arrived.isEmpty():
            return
        merged_history = audit.merge_summaries(
            history.recall(history.arrived, ["flight_id"])
        )
        previous_summaries = materialize(merged_history, "earlier-flights")
        updated_summaries = history.arrived
        if not previous_summaries.isEmpty():
            updated_summaries = audit.merge_summaries(
                union_all([previous_summaries, updated_summaries])
            )
        counts = [
            commit.read(_LATEST_AUDIT, audit.AUDIT_SCHEMA),
            audit.audit_count_deltas(updated_summaries),
            audit.audit_count_deltas(previous_summaries, sign=-1),
        ]
        latest_audit = commit.replace(
            _LATEST_AUDIT, audit.build_audit_row(union_all(counts), clock())
        )
        commit.append(AUDIT_TABLE, latest_audit)

    return start_commit_stream(audit_store, raw_flights, process_batch, every)


def read_latest_audit(audit_store: Store) -> DataFrame:
    """Return the last row appended by ``start_audit_stream``, if any."""
    return audit_store.read(_LATEST_AUDIT, audit.AUDIT_SCHEMA)
