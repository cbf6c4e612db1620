"""Split a single JSON array of any size into smaller arrays in parallel.

A task that starts mid-file does not know its nesting depth or whether it is inside a string. The
first pass therefore summarises each input split for both string states, and a prefix scan over the
summaries resolves each split's start state. The second pass then splits at top-level commas.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.session import session_settings
from flightloom.sources.scratch import materialize

PART_BYTES = 2**20
"""Approximate size in bytes of each output array."""

PART_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "32"}
"""Settings for jobs that read the output arrays. By default, a scan batch would hold thousands."""

# Record delimiter for splitting the file. It ends every document regardless of formatting, and in
# valid JSON it is never part of an escape sequence or a multi-byte character.
_RECORD_END = b"}"

_DEPTH_DELTAS = np.zeros(256, np.int8)
_DEPTH_DELTAS[list(b"[{")], _DEPTH_DELTAS[list(b"]}")] = 1, -1


class MalformedExport(ValueError):
    """Raised when a file is not exactly one JSON array."""


class _ScanState(NamedTuple):
    in_string: bool
    depth: int


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Yield the bytes of each split in order, in chunks of about ``PART_BYTES``."""
    records = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for split, rows in groupby(records, key=lambda row: row[0]):
        chunk = bytearray()
        delimiter = _RECORD_END if split else b""
        for _, record in rows:
            chunk += delimiter + record
            delimiter = _RECORD_END
            if len(chunk) >= PART_BYTES:
                yield split, bytes(chunk)
                chunk.clear()
        if chunk:
            yield split, bytes(chunk)


def _scan(chunk: bytes, state: _ScanState) -> tuple[_ScanState, np.ndarray]:
    """Return the scan state after a chunk and the byte offsets of its top-level commas."""
    data = np.frombuffer(chunk.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    in_string = np.logical_xor.accumulate(data == ord('"')) ^ state.in_string
    depth = state.depth + np.cumsum(_DEPTH_DELTAS[data] * ~in_string)
    commas = np.flatnonzero((data == ord(",")) & ~in_string & (depth == 1))
    return _ScanState(bool(in_string[-1]), int(depth[-1])), commas


def _summarise_splits(batches):
    for split, chunks in groupby(_iter_chunks(batches), key=lambda chunk: chunk[0]):
        states, size = [_ScanState(False, 0), _ScanState(True, 0)], 0
        for _, chunk in chunks:
            states, size = [_scan(chunk, state)[0] for state in states], size + len(
                chunk
            )
        summary = {"split": split, "size": size, "flips": states[0].in_string}
        yield pa.RecordBatch.from_pylist(
            [summary | {"deepens": [state.depth for state in states]}]
        )


def _resolve_start_states(
    records_df: DataFrame, file_size: int
) -> dict[int, tuple[bool, int]]:
    schema = "split long, size long, flips boolean, deepens array<long>"
    summaries = sorted(records_df.mapInArrow(_summarise_splits, schema).collect())
    states, in_string, depth = {}, False, 0
    for split, _, toggles_in_string, depth_deltas in summaries:
        states[split] = in_string, depth
        in_string, depth = (
            in_string ^ toggles_in_string,
            depth + depth_deltas[in_string],
        )
    if (
        not states
        or in_string
        or depth
        or sum(row.size for row in summaries) != file_size
    ):
        raise MalformedExport
    return states


def _split_at_top_level_commas(
    records_df: DataFrame, states: dict[int, tuple[bool, int]]
) -> DataFrame:
    """Break each split into fragments at every chunk's last top-level comma, dropping that comma.

    ``before`` counts the split's top-level commas that precede a fragment, and ``is_last`` flags
    the split's final fragment.
    """

    def iter_fragments(batches):
        def make_fragment(text: bytes, is_last: bool) -> pa.RecordBatch:
            row = {
                "split": split,
                "before": comma_count,
                "is_last": is_last,
                "text": text,
            }
            return pa.RecordBatch.from_pylist([row])

        for split, chunks in groupby(_iter_chunks(batches), key=lambda chunk: chunk[0]):
            state, buffer, comma_count = _ScanState(*states[split]), b"", 0
            for _, chunk in chunks:
                state, commas = _scan(chunk, state)
                if len(commas):
                    yield make_fragment(buffer + chunk[: commas[-1]], is_last=False)
                    buffer, chunk, comma_count = (
                        b"",
                        chunk[commas[-1] + 1 :],
                        comma_count + len(commas),
                    )
                buffer += chunk
            yield make_fragment(buffer, is_last=True)

    return records_df.mapInArrow(
        iter_fragments, "split long, before long, is_last boolean, text binary"
    )


def read_export_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read a single uncompressed file as small JSON arrays, one row per part.

    ``content`` holds the part's array, and ``before`` counts the elements that precede it.
    The file is one well-formed array if and only if every part is. Errors detected before the parts
    are parsed raise ``MalformedExport``. Only small per-split summaries are collected.
    """
    file_sizes = spark.read.format("binaryFile").load(path).select("length").take(2)
    if len(file_sizes) > 1:
        raise ValueError(f"{path} must name a single file.")
    records_df = spark.read.text(path, lineSep=_RECORD_END.decode()).selectExpr(
        "_metadata.file_block_start AS split", "BINARY(value) AS record"
    )
    # Both passes must see the same splits, even if the cluster is resized between them.
    split_settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with session_settings(spark, split_settings):
        states = _resolve_start_states(records_df, sum(size for (size,) in file_sizes))
        fragments_df = materialize(
            _split_at_top_level_commas(records_df, states), "export-pieces"
        )

    offsets = {"split": [], "offset": []}
    total_commas = 0
    for split, count in sorted(
        fragments_df.filter("is_last").select("split", "before").collect()
    ):
        offsets["split"].append(split)
        offsets["offset"].append(total_commas)
        total_commas += count
    indexed_df = fragments_df.join(
        F.broadcast(spark.createDataFrame(pa.table(offsets))), "split"
    ).selectExpr(
        "split",
        "STRING(text)",
        "is_last OR before = 0 AS at_border",
        "offset + before AS before",
    )

    # Shuffle only the fragments at split boundaries, to reassemble parts that span splits.
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "text")))["text"], ""
    )
    merged_df = (
        indexed_df.filter("at_border").groupBy("before").agg(merged_text.alias("text"))
    )
    parts_df = merged_df.union(
        indexed_df.filter("NOT at_border").select("before", "text")
    )

    element_offset = F.col("before")
    text = F.make_valid_utf8("text")
    opening_bracket = F.when(element_offset > 0, "[").otherwise("")
    closing_bracket = F.when(element_offset < total_commas, "]").otherwise("")
    content = F.concat(opening_bracket, text, closing_bracket)
    # An empty array is valid as a whole file, but as one of several parts it means an extra comma.
    has_extra_comma = F.lit(total_commas > 0) & content.rlike(r"\A\s*\[\s*\]")
    return parts_df.select(
        "before", F.when(has_extra_comma, "").otherwise(content).alias("content")
    )
