"""Orchestration of all streaming queries for a warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightloom import schema
from flightloom.feeds import ALERTS, EVENTS, FEEDS, FLIGHTS, Feed
from flightloom.plans.catalog import Catalog
from flightloom.plans.curated import build_star, refresh_star
from flightloom.plans.origins import update_origin_punctuality
from flightloom.plans.warehouse import RawFeeds, Warehouse
from flightloom.session import run_concurrently
from flightloom.streaming import monitors
from flightloom.streaming.cycles import (
    AVAILABLE_NOW,
    REFRESH_INTERVAL,
    await_all,
    build_stream_writer,
)
from flightloom.streaming.ingest import ingest
from flightloom.streaming.staging import start_audit_stream, start_cleansing_stream


def _start_staging_stream(
    warehouse: Warehouse, feed: Feed, current_year: int, every: timedelta | None
) -> StreamingQuery:
    """Start a feed's staging stream, resuming from the last batch build if there is one.

    The flights stream still reads all earlier rows once, as its state needs each ID's best version.
    """
    staging_store = warehouse.staging(feed)
    last_raw_commit = staging_store.snapshot().notes.get("raw_commit")
    if last_raw_commit is None or feed is FLIGHTS:
        raw_stream = warehouse.raw_feeds().stream(feed)
    else:
        raw_stream = warehouse.raw.stream(
            feed.table, feed.schema, after=last_raw_commit
        )
    return start_cleansing_stream(
        staging_store,
        raw_stream,
        feed,
        current_year,
        every,
        extend=last_raw_commit is not None,
    )


def _refresh_star_and_origins(
    warehouse: Warehouse, current_year: int, raw: RawFeeds | None = None
) -> None:
    """Refresh the star schema and origin punctuality from the raw layer. This is idempotent."""
    raw = raw or warehouse.raw_feeds()
    if warehouse.curated.snapshot().number:
        refresh_star(warehouse.curated, raw)
    else:
        build_star(warehouse.curated, raw, current_year)
    update_origin_punctuality(warehouse)


def _start_star_refresh_stream(
    warehouse: Warehouse, current_year: int, every: timedelta | None
) -> StreamingQuery:
    """Start refreshing the star schema on new raw data. The refresh tracks its own progress."""
    trigger_stream = warehouse.raw.stream("*", "file_name string")
    writer = build_stream_writer(
        trigger_stream, f"{warehouse.curated.path}/checkpoint", every
    )
    return writer.foreachBatch(
        lambda _batch_df, _batch_id: _refresh_star_and_origins(warehouse, current_year)
    ).start()


def _start_monitors(
    warehouse: Warehouse, every: timedelta | None
) -> list[StreamingQuery]:
    read_stream = warehouse.raw_feeds().stream
    live_store = warehouse.live
    return [
        monitors.keep_flight_status(
            live_store(schema.FLIGHT_STATUS), read_stream(EVENTS), every
        ),
        monitors.keep_hourly_delays(
            live_store(schema.HOURLY_DELAYS), read_stream(EVENTS), every
        ),
        monitors.keep_alert_confirmations(
            live_store(schema.ALERT_CONFIRMATIONS),
            read_stream(ALERTS),
            read_stream(EVENTS),
            every,
        ),
    ]


def follow(
    warehouse: Warehouse,
    source_streams: Mapping[str, DataFrame],
    current_year: int,
    every: timedelta | None = REFRESH_INTERVAL,
    with_monitors: bool = True,
) -> None:
    """Ingest the source streams and keep every layer and origin punctuality up to date.

    Ingestion and staging start concurrently with the initial star schema refresh, which covers the
    raw rows present at startup. After that refresh, all tables can be queried by name.
    ``with_monitors`` also maintains the other live tables. Blocks until a stream fails or, with
    ``AVAILABLE_NOW``, until all available data has been processed.
    """
    initial_raw = warehouse.raw_feeds()
    queries: list[StreamingQuery] = []

    def prepare_star() -> None:
        _refresh_star_and_origins(warehouse, current_year, initial_raw)
        Catalog.register(warehouse)

    def start_feed_streams() -> None:
        for kind, files in source_streams.items():
            queries.append(ingest(warehouse.raw, files, kind, every))
        if every is AVAILABLE_NOW:
            await_all(*queries)
        for feed in FEEDS:
            queries.append(_start_staging_stream(warehouse, feed, current_year, every))
        queries.append(
            start_audit_stream(
                warehouse.audit, warehouse.raw_feeds().stream(FLIGHTS), every
            )
        )

    try:
        run_concurrently(warehouse.spark, prepare_star, start_feed_streams)
        queries.append(_start_star_refresh_stream(warehouse, current_year, every))
        await_all(
            *queries, *(_start_monitors(warehouse, every) if with_monitors else ())
        )
    finally:
        for query in queries:
            query.stop()
