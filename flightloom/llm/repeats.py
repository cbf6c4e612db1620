"""Exact substring deduplication, using a run-length index per shard of the corpus.

A *window* is any substring of the minimum duplicate length. There is no corpus-wide index.
Instead, windows are partitioned by content, so identical windows land in the same partition:

1. A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings. Consecutive
   windows with the same anchor form a *segment*.
2. An anchor that occurs once cannot be part of a duplicate. The remaining segments are deduplicated
   and fetched, so unique text is never indexed and any number of copies costs no more than two.
3. Segments are shuffled by anchor. Each task builds run-length indexes over them, streams their
   matching statistics and emits the byte ranges of long matches.
4. The ranges are joined back to every occurrence of the segment.

To avoid skew, a hot anchor, such as one in a footer on a third of all pages, is not sent to a
single task. Its segments are processed recursively with longer anchors, up to the window length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.llm.batches import (
    byte_lengths,
    expand_counts,
    flatten_bytes,
    make_key_boundary_finder,
    find_run_starts,
    slice_by_size,
    split_text_batches,
    rebatch_by_group,
)
from flightloom.llm.columns import document_key, text_as_bytes
from flightloom.llm.run_index import RunLengthIndex
from flightloom.llm.steps import stored_steps
from flightloom.session import shuffle_partitions
from flightloom.sources.scratch import materialize

INDEX_BYTES = 2**18
"""Number of segment bytes that a task indexes at once."""

HOT_ANCHOR_THRESHOLD = 128
"""An anchor is hot if it has more occurrences than this, or more than fit in one index."""

_HASH_BLOCK = 2**15
_HASH_BASE = 0x9E3779B97F4A7C15


class _AnchorFinder:
    """Computes the anchor of every window in a byte array, one block at a time."""

    def __init__(self, window: int, anchor: int):
        self._window, self._anchor = window, anchor
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(_HASH_BLOCK + window, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )

    def _hashes(self, block: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self._powers[1 : len(block) + 1], out=prefix_sums[1:])
        hashes = prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
        hashes *= self._inverse_powers[: len(hashes)]
        return hashes

    def _least_per_window(self, minima: np.ndarray) -> np.ndarray:
        width = 1
        target_width = self._window - self._anchor + 1
        while width < target_width:
            step = min(width, target_width - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima

    def runs(
        self, data: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor of each run of windows that share an anchor.

        A run can contain two identical windows only if its anchor slides out of a window and the
        minimum hash stays the same. The run is split there so the anchor is not counted as unique.
        """
        changes, anchors, recurrences = [], [], []
        for start in range(0, len(data) - self._window + 1, _HASH_BLOCK):
            hashes = self._hashes(data[start : start + _HASH_BLOCK + self._window - 1])
            minima = self._least_per_window(hashes)
            block_changes = find_run_starts(minima)
            changes.append(block_changes + start)
            anchors.append(minima[block_changes])
            block_recurrences = np.flatnonzero(hashes[: len(minima) - 1] == minima[1:])
            recurrences.append(block_recurrences + 1 + start)
        changes = np.concatenate(changes)
        recurrences = np.concatenate([*recurrences, [0]])
        starts = np.append(changes, text_starts)
        starts = np.sort(
            np.append(starts, recurrences[recurrences[:-1].searchsorted(starts + 1)])
        )
        starts = starts[find_run_starts(starts)]
        anchors = np.concatenate(anchors).view(np.int64)
        return starts, anchors[changes.searchsorted(starts, "right") - 1]


def _locate_segments(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return the position, ``anchor`` and 128-bit ``digest`` of each segment in ``texts``."""

    def split_into_segments(batches):
        finder = _AnchorFinder(window, anchor)
        for batch in split_text_batches(batches, 2**22):
            data, offsets = flatten_bytes(batch["text"])
            run_starts, anchors = finder.runs(data, offsets[:-1])
            rows = offsets.searchsorted(run_starts, "right") - 1
            stops = np.minimum(
                np.append(run_starts[1:], len(data)), offsets[rows + 1] - window + 1
            )
            # Periodic text never changes anchor, so split long runs into several segments.
            run, part = expand_counts(np.maximum(-((run_starts - stops) // window), 0))
            starts = run_starts[run] + part * window
            rows = rows[run]
            ends = np.minimum(starts + window, stops[run]) + window - 1
            segments = map(
                data.data.__getitem__, map(slice, starts.tolist(), ends.tolist())
            )
            yield pa.record_batch(
                {
                    "source": batch["source"].take(rows),
                    "copies": batch["copies"].take(rows),
                    "start": (starts - offsets[rows]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "anchor": anchors[run],
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, segments), pa.binary()
                    ),
                }
            )

    key_type = texts.schema["source"].dataType.simpleString()
    schema = f"source {key_type}, copies int, start int, length int, anchor long, digest binary"
    return texts.filter(F.length("text") >= window).mapInArrow(
        split_into_segments, schema
    )


def _find_candidate_segments(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return segment occurrences with a non-unique anchor, flagging hot anchors as ``crowded``."""
    hot_threshold = min(HOT_ANCHOR_THRESHOLD, INDEX_BYTES // window)
    with stored_steps(texts.sparkSession) as checkpoint:
        occurrences = materialize(_locate_segments(texts, window, anchor), "places")
        shared_anchors = (
            occurrences.groupBy("anchor")
            .agg(F.sum("copies").alias("n"))
            .filter("n > 1")
            .select("anchor", (F.col("n") > hot_threshold).alias("crowded"))
        )
        return checkpoint(
            occurrences.join(materialize(shared_anchors, "anchors"), "anchor")
        )


def _distinct_segments(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate segments, returning each one's ``text`` and ``copies`` count, capped at two."""

    def fetch_segments(batches):
        for batch in split_text_batches(batches, 2**22):
            data, offsets = flatten_bytes(batch["text"])
            lookups = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            rows, _ = expand_counts(batch["wanted"].value_lengths().to_numpy())
            starts = offsets[rows] + lookups["start"].to_numpy()
            ends = starts + lookups["length"].to_numpy()
            segments = map(
                data.data.__getitem__, map(slice, starts.tolist(), ends.tolist())
            )
            metadata = lookups.drop_columns(["start", "length"])
            yield metadata.append_column("text", pa.array(segments, pa.binary()))

    first_occurrence = F.min(F.struct("source", "start", "length")).alias("first")
    copies = F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies")
    lookup = F.struct(
        "digest", "anchor", "crowded", "copies", "first.start", "first.length"
    )
    lookups_by_source = (
        candidates.groupBy("digest", "anchor", "crowded")
        .agg(first_occurrence, copies)
        .groupBy(F.col("first.source").alias("source"))
        .agg(F.collect_list(lookup).alias("wanted"))
    )
    source_texts = (
        texts.drop("copies")
        .join(lookups_by_source, "source")
        .dropDuplicates(["source"])
    )
    schema = "digest binary, anchor long, crowded boolean, copies int, text binary"
    return source_texts.select("text", "wanted").mapInArrow(fetch_segments, schema)


def _find_repeated_ranges(segments: DataFrame, window: int) -> DataFrame:
    """Return each segment's byte ranges covered by a window duplicated under the same anchor."""

    def find_batch_matches(batch: pa.RecordBatch) -> pa.RecordBatch:
        dupes = np.flatnonzero(batch["copies"].to_numpy() > 1)
        data, offsets = flatten_bytes(
            batch["text"].take(np.append(np.arange(len(batch)), dupes))
        )
        match_lengths = RunLengthIndex.build(data, offsets).matching_statistics()
        hits = np.flatnonzero(match_lengths[: offsets[len(batch)]] >= window)
        rows = offsets.searchsorted(hits, "right") - 1
        run_starts = find_run_starts(hits - np.arange(len(hits)), rows)
        starts = hits[run_starts] - offsets[rows[run_starts]]
        ends = starts + np.diff(run_starts, append=len(hits)) + window - 1
        sources = batch["digest"].take(rows[run_starts])
        return pa.record_batch({"source": sources, "start": starts, "end": ends})

    def find_partition_matches(batches):
        for batch, bounds in rebatch_by_group(
            batches, make_key_boundary_finder("anchor")
        ):
            sizes = (byte_lengths(batch["text"]) + 1) * batch["copies"].to_numpy()
            for chunk in slice_by_size(
                np.add.reduceat(sizes, bounds[:-1]), INDEX_BYTES
            ):
                yield find_batch_matches(
                    batch[bounds[chunk.start] : bounds[chunk.stop]]
                )

    shards = segments.repartition(shuffle_partitions(segments.sparkSession), "anchor")
    schema = "source binary, start long, end long"
    return shards.sortWithinPartitions("anchor").mapInArrow(
        find_partition_matches, schema
    )


def _merge_ranges(ranges: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent ranges within each sorted list."""
    rows, _ = expand_counts(ranges.value_lengths().to_numpy())
    starts, ends = (field.to_numpy() for field in ranges.flatten().flatten())
    # Offset each list past the previous one so a single running maximum works for all lists.
    max_ends = np.maximum.accumulate(ends + (rows << 32))
    group_starts = np.flatnonzero(starts + (rows << 32) > np.append(-1, max_ends[:-1]))
    merged = [starts[group_starts], np.maximum.reduceat(ends, group_starts)]
    offsets = (
        rows[group_starts].searchsorted(np.arange(len(ranges) + 1)).astype(np.int32)
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(merged, ["start", "end"])
    )


def _repeated_spans(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Return the maximal ``spans`` covered by duplicate windows, for each ``source`` that has any.

    ``texts`` must have a ``source`` key, a binary ``text`` and a ``copies`` count.
    """
    anchor_length, *longer_lengths = anchor_lengths
    candidates = _find_candidate_segments(texts, window, anchor_length)
    segments = materialize(_distinct_segments(candidates, texts), "segments")
    hot = segments.filter("crowded").select(
        F.col("digest").alias("source"), "copies", "text"
    )
    if longer_lengths and hot.count():
        hot_matches = _repeated_spans(hot, window, longer_lengths).select(
            "source", F.inline_outer("spans")
        )
        matches = _find_repeated_ranges(segments.filter("NOT crowded"), window).union(
            hot_matches
        )
    else:
        matches = _find_repeated_ranges(segments, window)
    matches = materialize(matches, "marks").toDF("digest", "from", "to")
    offset = F.col("start")
    span = F.struct(
        (offset + F.col("from")).alias("start"), (offset + F.col("to")).alias("end")
    )
    merge_udf = F.arrow_udf(_merge_ranges, "array<struct<start: long, end: long>>")
    ranges = (
        candidates.join(matches, "digest")
        .groupBy("source")
        .agg(F.collect_set(span).alias("all"))
    )
    return ranges.select("source", merge_udf(F.sort_array("all")).alias("spans"))


def _with_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return each document's ``text``, duplicate ``spans`` and other columns (as ``row``)."""
    anchor_lengths = sorted({max(window // 4, 1), window - window // 8, window})
    source = document_key().alias("source")
    with stored_steps(docs.sparkSession) as checkpoint:
        texts = docs.select(source, F.lit(1).alias("copies"), text_as_bytes())
        spans = checkpoint(_repeated_spans(texts, window, anchor_lengths))
    keyed_docs = docs.select(
        source, F.struct("*").dropFields("text").alias("row"), F.col("text")
    )
    joined = keyed_docs.join(spans, "source", "left")
    return joined.select("row", "text", F.coalesce("spans", F.array()).alias("spans"))


def _cut_spans_column(concat: Callable[[list[bytes]], bytes]):
    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned = []
        for text, text_spans in zip(texts, spans.to_pylist()):
            text = text.as_py()
            bounds = [
                0,
                *(bound for span in text_spans for bound in span.values()),
                len(text),
            ]
            cleaned.append(
                concat(
                    [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
                )
            )
        return pa.array(cleaned, pa.binary())

    return remove_spans(text_as_bytes(), "spans")


def find_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Find all bytes covered by a ``window``-byte substring that occurs more than once.

    Text is treated as UTF-8 and matches never cross document boundaries. Occurrences may be in the
    same document and may overlap. All are reported, including the first. Returns ``doc_id``,
    ``n_bytes``, the maximal ``spans`` (``start``, exclusive ``end``) and the ``kept`` bytes.

    The output has one row per input row, regardless of id, and duplicate rows count as repeats.
    Null text is treated as empty, and text shorter than the window has no spans. Long texts are
    indexed in segments like any other. Other columns are ignored. Empty input gives empty output.
    """
    n_bytes = F.length(text_as_bytes()).cast("long").alias("n_bytes")
    kept_bytes = _cut_spans_column(b"".join).alias("kept")
    return _with_spans(docs, window).select("row.doc_id", n_bytes, "spans", kept_bytes)


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all rows and columns.

    Partially removed multi-byte characters are dropped entirely. Null text stays null.
    """

    def join_valid_utf8(parts: list[bytes]) -> bytes:
        return "".join(part.decode(errors="ignore") for part in parts).encode()

    text = F.when(
        F.col("text").isNotNull(), _cut_spans_column(join_valid_utf8).cast("string")
    )
    columns = (text if name == "text" else F.col("row")[name] for name in docs.columns)
    return _with_spans(docs, window).select(*columns).toDF(*docs.columns)
