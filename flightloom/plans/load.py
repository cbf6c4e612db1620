"""Ingest delivered files into the raw layer exactly once.

Rows and their load history entries are written in one atomic commit, so a file is either both
loaded and recorded, or neither. Each file is parsed once, regardless of the mix of feeds.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.feeds import CSV_FEEDS, JSON_FEEDS, Feed
from flightloom.functions.choices import value_by_feed
from flightloom.operators.frames import with_labels, union_all
from flightloom.operators.skew import repartition_if_small
from flightloom.session import concurrently, session_settings
from flightloom.sources import csv_files, json_files
from flightloom.sources.json_exports import (
    PART_SETTINGS,
    MalformedExport,
    read_export_parts,
)
from flightloom.sources.scratch import job_scratch, materialize
from flightloom.sources.store import Commit, Snapshot, Store

CSV = "csv"
JSON = "json"

LOADED = "LOADED"
FAILED = "FAILED"

# Raw-layer tables other than the feed tables and their document tables.
LOAD_HISTORY = "load_history"
UNREADABLE_DOCUMENTS = "unreadable_documents"
OTHER_DOCUMENTS = "other_documents"
MALFORMED_FILES = "malformed_json_files"
EMPTY_FILES = "empty_json_files"

DOCUMENT_SCHEMA = "file_name string, feed string, position bigint, src string"
_HISTORY_SCHEMA = (
    "file_name string, feed string, status string, rows_parsed bigint, bad_rows bigint, "
    "rows_loaded bigint, format string, arrived_ts timestamp_ntz, checksum bigint, load_number int"
)
_FILE_COLUMNS = ("file_name", "feed", "arrived_ts", "checksum")

LONG_FILE_LINES = 10_000
"""CSV files above this line count are shuffled to spread their parsing across tasks."""

_NAME_BUCKETS = 2**16
"""Maximum number of hash buckets used to filter a scan by file name."""

_TASK_BYTES = 2**19
"""Target bytes per task. Each task writes a file per feed, so smaller tasks are not worthwhile."""

# With one open writer per table, a task does not have to buffer its rows and sort them by table.
_LOAD_SETTINGS = json_files.PARSING_SETTINGS | {
    "spark.sql.maxConcurrentOutputFileWriters": "8"
}


def document_table(feed: Feed) -> str:
    """Return the name of the raw table that holds a JSON feed's original documents."""
    return f"{feed.table}_documents"


DOCUMENT_TABLES = (*map(document_table, JSON_FEEDS), OTHER_DOCUMENTS)


def _filter_by_file_name(files: DataFrame, file_names: DataFrame) -> DataFrame:
    """Filter files by name, using predicates that let the scan skip nearly all other content."""
    name_col = F.col("file_name")
    bucket_expr = f"pmod(hash(file_name), {_NAME_BUCKETS})"
    name_stats = file_names.agg(
        F.min(name_col), F.max(name_col), F.collect_set(F.expr(bucket_expr))
    )
    min_name, max_name, buckets = name_stats.first()
    if not buckets:
        return files.limit(0)
    candidates = files.filter(name_col.between(min_name, max_name)).filter(
        f"{bucket_expr} IN ({str(buckets)[1:-1]})"
    )
    return candidates.join(file_names, "file_name", "left_semi")


def _find_pending_files(
    commit: Commit, files: DataFrame, file_format: str
) -> DataFrame:
    """Return the files still to load. A failed file is retried only if its checksum has changed.

    Already loaded files are excluded by name first, so only new and failed files are read.
    """
    checksum = F.xxhash64("content")
    if LOAD_HISTORY not in commit:
        return files.withColumn("checksum", checksum)
    history = commit.read(LOAD_HISTORY).filter(F.col("format") == file_format)
    file_names = files.select("file_name").join(
        history.filter(history.status == LOADED), "file_name", "anti"
    )
    unloaded = _filter_by_file_name(
        files, materialize(file_names, "new-files")
    ).withColumn("checksum", checksum)
    return unloaded.join(
        history.filter(history.status == FAILED), ["file_name", "checksum"], "anti"
    )


def _load_csv(commit: Commit, files: DataFrame) -> DataFrame | None:
    """Append valid files to their raw tables. Return per-file results, or ``None`` if no files.

    Validated files are first materialized, partitioned by feed, so each table scans only its own.
    """
    target = value_by_feed(CSV_FEEDS, lambda feed: feed.table)
    validated = csv_files.validate_files(repartition_if_small(files, _TASK_BYTES))
    validated = materialize(
        validated.withColumn("target", target), "csv-files", partition_by="target"
    )
    max_lines = dict(validated.groupBy("target").max("rows_parsed").collect())
    if not max_lines:
        return None
    is_valid = F.col("bad_rows") == 0
    is_long = F.col("rows_parsed") > LONG_FILE_LINES

    def append_feed(feed: Feed) -> None:
        feed_files = validated.filter(is_valid & (F.col("target") == feed.table))
        rows = csv_files.parse_typed_rows(
            feed_files.filter(~is_long), feed, "file_name"
        )
        if max_lines[feed.table] > LONG_FILE_LINES:
            rebalanced = csv_files.parse_typed_rows(
                feed_files.filter(is_long), feed, "file_name", rebalance=True
            )
            rows = rows.unionByName(rebalanced)
        commit.append(feed.table, rows)

    concurrently(
        files.sparkSession, append_feed, (f for f in CSV_FEEDS if f.table in max_lines)
    )
    return validated.select(
        *_FILE_COLUMNS, "rows_parsed", "bad_rows", is_valid.alias("accepted")
    )


def _land_documents(commit: Commit, documents: DataFrame) -> dict[str, DataFrame]:
    """Append each document to its feed's document table, and record malformed and empty files."""
    table = (
        F.when(~F.col("well_formed"), MALFORMED_FILES)
        .when(F.isnull("position"), EMPTY_FILES)
        .otherwise(
            F.coalesce(
                value_by_feed(JSON_FEEDS, document_table), F.lit(OTHER_DOCUMENTS)
            )
        )
    )
    documents = json_files.flag_unreadable(documents).withColumn("table", table)
    landing_rows = documents.select(
        *_FILE_COLUMNS, "position", "src", "unreadable", "table"
    )
    return commit.append_each(landing_rows, "table")


def _load_documents(commit: Commit, documents: DataFrame) -> DataFrame | None:
    """Land and parse the documents. Return per-file results, or ``None`` if there are no files.

    The first load creates both typed tables, even if one of them has no documents.
    """
    landed = _land_documents(commit, documents)
    if not landed:
        return None
    all_landed = union_all(
        rows.withColumn("accepted", F.lit(name != MALFORMED_FILES))
        for name, rows in landed.items()
    )
    is_unreadable = F.size("unreadable") > 0

    appends = {UNREADABLE_DOCUMENTS: all_landed.filter(is_unreadable).drop("accepted")}
    for feed in JSON_FEEDS:
        if document_table(feed) in landed:
            appends[feed.table] = json_files.shred(landed[document_table(feed)], feed)
        elif feed.table not in commit:
            appends[feed.table] = commit.read(feed.table, feed.schema)
    concurrently(
        commit.store.spark, lambda name: commit.append(name, appends[name]), appends
    )

    return all_landed.groupBy(*_FILE_COLUMNS, "accepted").agg(
        F.count("position").alias("rows_parsed"),
        F.count_if(is_unreadable).alias("bad_rows"),
    )


def _load_json(commit: Commit, files: DataFrame) -> DataFrame | None:
    return _load_documents(
        commit, json_files.split_documents(repartition_if_small(files, _TASK_BYTES))
    )


def _build_history_entries(results: DataFrame, load_number: int) -> DataFrame:
    accepted = F.col("accepted")
    valid_row_count = F.col("rows_parsed") - F.col("bad_rows")
    return results.select(
        "file_name",
        "feed",
        F.when(accepted, LOADED).otherwise(FAILED).alias("status"),
        "rows_parsed",
        "bad_rows",
        F.when(accepted, valid_row_count).otherwise(0).alias("rows_loaded"),
        "format",
        "arrived_ts",
        "checksum",
        F.lit(load_number).alias("load_number"),
    )


@contextmanager
def _open_raw_commit(raw: Store, *inputs: DataFrame) -> Iterator[Commit]:
    """Open a raw-layer commit. Also configure the inputs' sessions, as micro-batches use their own."""
    with ExitStack() as stack:
        for session in (raw.spark, *(df.sparkSession for df in inputs)):
            stack.enter_context(session_settings(session, _LOAD_SETTINGS))
        with job_scratch(raw.spark), raw.commit() as commit:
            yield commit


def load_files(raw: Store, deliveries: Mapping[str, DataFrame]) -> None:
    """Load new ``CSV`` and ``JSON`` files and record each file's result in the load history.

    A CSV file with any invalid line is rejected entirely, and each loaded row keeps its
    ``file_name``. A JSON file is rejected unless it is a single well-formed array. Documents are
    landed as is and then parsed; those with an unparseable number or timestamp are quarantined.
    """
    loaders = {CSV: _load_csv, JSON: _load_json}
    with _open_raw_commit(raw, *deliveries.values()) as commit:

        def load_format(file_format: str) -> DataFrame | None:
            return loaders[file_format](
                commit,
                _find_pending_files(commit, deliveries[file_format], file_format),
            )

        results = [
            with_labels(file_results, format=file_format)
            for file_format, file_results in concurrently(
                raw.spark, load_format, deliveries
            ).items()
            if file_results is not None
        ]
        if results:
            commit.append(
                LOAD_HISTORY, _build_history_entries(union_all(results), commit.number)
            )


def load_csv(raw: Store, files: DataFrame) -> None:
    """Run ``load_files`` on CSV files only."""
    load_files(raw, {CSV: files})


def load_json(raw: Store, files: DataFrame) -> None:
    """Run ``load_files`` on JSON files only."""
    load_files(raw, {JSON: files})


def backfill(raw: Store, path: str, feed: Feed) -> None:
    """Append bulk CSV exports, which may be too large to be read as whole files, to a raw table.

    Any invalid line fails the whole load. Previously loaded paths are skipped.
    """
    with raw.commit() as commit:
        loaded_paths = commit.notes.setdefault("backfills", [])
        if path not in loaded_paths:
            commit.append(feed.table, csv_files.scan_csv(raw.spark, path, feed))
            loaded_paths.append(path)


def load_export(raw: Store, path: str, feed: Feed) -> bool:
    """Load a JSON array of any size and layout, with the same validation as delivered files.

    The file is split across tasks. Previously loaded paths are skipped. If the export is not a
    single well-formed array, load nothing, record it as failed and return ``False``.
    """
    is_loaded = (F.col("file_name") == path) & (F.col("status") == LOADED)
    if not raw.read(LOAD_HISTORY, _HISTORY_SCHEMA).filter(is_loaded).isEmpty():
        return True
    values = (
        F.lit(path),
        F.lit(feed.table),
        F.localtimestamp(),
        F.lit(None).cast("bigint"),
    )
    file_metadata = dict(zip(_FILE_COLUMNS, values))

    def append_history(commit: Commit, result: DataFrame) -> None:
        commit.append(
            LOAD_HISTORY,
            _build_history_entries(with_labels(result, format=JSON), commit.number),
        )

    try:
        with session_settings(raw.spark, PART_SETTINGS), _open_raw_commit(
            raw
        ) as commit:
            parts = json_files.split_documents(
                read_export_parts(raw.spark, path).withColumns(file_metadata)
            )
            documents = parts.withColumn("position", F.expr("position + before"))
            result = _load_documents(commit, documents)
            if not result.filter("NOT accepted").isEmpty():
                raise MalformedExport
            append_history(commit, result)
    except MalformedExport:
        with raw.commit() as commit:
            failed_result = raw.spark.sql(
                "SELECT false AS accepted, 0L AS rows_parsed, 0L AS bad_rows"
            )
            append_history(commit, failed_result.withColumns(file_metadata))
        return False
    return True


def rebuild_typed_table(raw: Store, feed: Feed) -> None:
    """Create or replace a JSON feed's typed table from its documents, e.g. after a schema change."""
    with _open_raw_commit(raw) as commit:
        documents = commit.read(document_table(feed), DOCUMENT_SCHEMA)
        commit.replace(
            feed.table, json_files.shred(json_files.flag_unreadable(documents), feed)
        )


def read_landed_documents(raw: Store) -> DataFrame:
    """Return the original documents of all feeds."""
    snapshot = raw.snapshot()
    tables = (snapshot.read(table, DOCUMENT_SCHEMA) for table in DOCUMENT_TABLES)
    return union_all(tables).select("file_name", "feed", "position", "src")


def get_arrival_times(raw: Snapshot) -> DataFrame:
    """Return the ``arrived_ts`` of each loaded ``file_name``."""
    loaded = raw.read(LOAD_HISTORY, _HISTORY_SCHEMA).filter(F.col("status") == LOADED)
    return loaded.select("file_name", "arrived_ts")


def build_load_report(raw: Store, file_format: str) -> DataFrame:
    """Return the result of the latest load attempt for each ``CSV`` or ``JSON`` file."""
    result = F.struct("feed", "status", "rows_parsed", "bad_rows", "rows_loaded")
    return (
        raw.read(LOAD_HISTORY, _HISTORY_SCHEMA)
        .filter(F.col("format") == file_format)
        .groupBy("file_name")
        .agg(F.max_by(result, "load_number").alias("latest"))
        .select("file_name", "latest.*")
    )
