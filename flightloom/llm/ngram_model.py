"""Stupid Backoff language-model scoring (Brants et al., 2007) using joins and aggregations.

A word's score is the relative frequency of the longest known n-gram ending in it, times a penalty
for each context word dropped. The suffix of a known n-gram is always known too, so the log score
telescopes: it equals the unknown-word score plus a fixed *gain* for each known n-gram ending in the
word. Scoring is therefore an inner join of exploded n-grams with the count tables, followed by a
sum per document. Word order never has to be restored, and the join drops unknown n-grams.

N-grams are identified by a 64-bit hash, which is also the partition key. Partitions are processed
in a few sequential waves, so only a fraction of the n-grams is on scratch disk at any time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    find_run_starts,
    split_text_batches,
)
from flightloom.llm.columns import doc_id, text_as_bytes
from flightloom.llm.frequent import commonest
from flightloom.llm.steps import stored_steps
from flightloom.operators.frames import sum_columns, union_all
from flightloom.session import shuffle_partitions
from flightloom.sources.scratch import materialize

COMMON_NGRAMS = 2**19
"""Maximum number of frequent n-grams whose gains are broadcast instead of joined."""

SHARD_NGRAMS = 2**21
"""Approximate limit on the n-grams a task holds at once when merging counts or joining gains."""

_BATCH_BYTES = 2**20
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(8)] + [-1])


class _Ngrams(NamedTuple):
    """A batch's n-grams of one length, with their context (prefix) and suffix hashes."""

    row: np.ndarray
    ngram: np.ndarray
    context: np.ndarray
    suffix: np.ndarray


def _ngram_hash(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    mixed = context * _HASH_MULTIPLIER
    mixed += suffix
    mixed ^= (mixed.view(np.uint64) >> 32).view(np.int64)
    mixed *= _HASH_MULTIPLIER
    return mixed


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word, reading eight bytes at a time."""
    int64_view = np.ndarray(len(data) - 7, "<i8", data, strides=1)
    hashes = int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    pending, offset = np.flatnonzero(lengths > 8), 8
    while len(pending):
        remaining = lengths[pending] - offset
        chunk = (
            int64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = _ngram_hash(hashes[pending], offset) ^ chunk
        pending = pending[remaining > 8]
        offset = offset + 8
    return hashes


def _words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _Ngrams]]:
    """Yield small batches with their unigrams, tokenized on ASCII whitespace."""
    for batch in split_text_batches(batches, _BATCH_BYTES):
        texts = batch["text"].to_pylist()
        data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        before, last = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        counts = np.diff(
            before.searchsorted(sizes_to_offsets([len(text) + 1 for text in texts]))
        )
        rows = np.repeat(np.arange(len(batch), dtype=np.int32), counts)
        lengths = last - before
        word_hashes = _hash_words(data, before + 1, lengths)
        yield batch, _Ngrams(
            rows, _ngram_hash(lengths, word_hashes), lengths, word_hashes
        )


def _extract_ngrams(words: _Ngrams, order: int) -> list[_Ngrams]:
    """Return the n-grams of each length up to ``order``, without crossing document boundaries."""
    ngrams = [words]
    while len(ngrams) < order:
        rows, prev_hashes = ngrams[-1][:2]
        same_doc = rows[1:] == rows[:-1]
        context = prev_hashes[:-1][same_doc]
        suffix = prev_hashes[1:][same_doc]
        ngrams.append(
            _Ngrams(rows[1:][same_doc], _ngram_hash(context, suffix), context, suffix)
        )
    return ngrams


@dataclass(frozen=True)
class _HashPartition:
    """One of several equal-sized partitions of the hash space."""

    number: int
    of: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & 0xFFFF) * self.of >> 16 == self.number

    def holds_column(self, name: str) -> Column:
        return F.shiftright(F.col(name).bitwiseAND(0xFFFF) * self.of, 16) == self.number


def _shard_ids(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each hash to one of ``n_shards`` equal-width ranges."""
    return ((hashes >> 40) + 2**23) * n_shards >> 24


def _shard_column(name: str, n_shards: int) -> Column:
    return F.shiftright((F.shiftright(name, 40) + 2**23) * n_shards, 24).cast("int")


def _sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order, along with their original indices.

    Sorting values is much faster than ``argsort``, so each index is packed into its hash's low
    bits. A second sort fixes the order of the rare hashes that differ only in those bits.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[correction], order[correction]
    return sorted_hashes, order


def _sum_counts(
    context: np.ndarray, suffix: np.ndarray, count: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum the counts per n-gram, sorted by hash."""
    hashes, order = _sort_hashes(_ngram_hash(context, suffix))
    starts = find_run_starts(hashes)
    first_idx = order[starts]
    distinct = {
        "ngram": hashes[starts],
        "context": context[first_idx],
        "suffix": suffix[first_idx],
    }
    return distinct | {"count": np.add.reduceat(count[order], starts, dtype=np.int64)}


def _count_ngrams(
    texts: DataFrame, length: int, wave: _HashPartition, n_shards: int, discount: int
) -> DataFrame:
    """Return n-grams of one length with context, suffix and discounted ``count``, if positive.

    Counts are pre-aggregated before the shuffle, so a hot n-gram is sent at most once per batch.
    They are shuffled as one row of packed arrays per shard, much cheaper than one row per n-gram.
    """
    dtypes = {
        "context": np.dtype("<i8"),
        "suffix": np.dtype("<i8"),
        "count": np.dtype("<i4"),
    }

    def count_batches(batches):
        for _, words in _words(batches):
            _, hashes, context, suffix = _extract_ngrams(words, length)[-1]
            indices = np.flatnonzero(wave.holds(hashes))
            sums = _sum_counts(
                context[indices], suffix[indices], np.ones(len(indices), np.int64)
            )
            shard = _shard_ids(sums["ngram"], n_shards)
            starts = find_run_starts(shard)
            offsets = np.append(starts, len(shard))
            arrays = {
                name: to_binary_array(
                    sums[name].astype(dtype), offsets * dtype.itemsize
                )
                for name, dtype in dtypes.items()
            }
            yield pa.record_batch({"shard": shard[starts].astype(np.int32), **arrays})

    def merge_shard(partials: pa.Table) -> pa.Table:
        packed = (flatten_bytes(partials[name].combine_chunks())[0] for name in dtypes)
        sums = _sum_counts(
            *(data.view(dtype) for data, dtype in zip(packed, dtypes.values()))
        )
        sums["count"] -= discount
        return pa.table(sums).filter(sums["count"] > 0)

    partial_schema = ", ".join(["shard int", *(f"{name} binary" for name in dtypes)])
    partial_counts = texts.select("text").mapInArrow(count_batches, partial_schema)
    by_shard = partial_counts.repartitionById(n_shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        merge_shard, "ngram long, context long, suffix long, count long"
    )


@dataclass(frozen=True)
class BackoffModel:
    """One materialized table per n-gram length: ``ngram``, ``count``, log ``score``, ``gain``."""

    tables: tuple[DataFrame, ...]
    log_backoff: float
    log_unknown: float


def train_backoff_model(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    leave_one_out: bool = False,
    waves: int = 2,
) -> BackoffModel:
    """Train a model by counting all n-grams of up to ``order`` words in each full ``text``.

    A model overestimates scores on its training corpus because it has seen every n-gram.
    ``leave_one_out`` subtracts one from each count, so no occurrence contributes to its own score.
    An unknown word is treated as seen once, with one extra backoff penalty. Null text is treated as
    empty, and rows are not deduplicated.
    """
    spark = docs.sparkSession
    texts = docs.select(text_as_bytes())
    discount = int(leave_one_out)
    log_backoff = math.log(backoff)

    def score_ngrams(length: int, lower_order: DataFrame) -> DataFrame:
        parts = [
            _count_ngrams(texts, length, _HashPartition(i, waves), n_shards, discount)
            for i in range(waves)
        ]
        counts = union_all([materialize(part, "counts") for part in parts])
        contexts = lower_order.select(
            F.col("ngram").alias("context"), F.col("count").alias("all")
        )
        score = F.log(F.col("count") / F.col("all")).cast("float").alias("score")
        return counts.join(contexts, "context").select(
            "ngram", "suffix", "count", score
        )

    def with_gain(ngrams: DataFrame, fallback: Column) -> DataFrame:
        gain = (F.col("score") - fallback - log_backoff).cast("float").alias("gain")
        return ngrams.select("ngram", "count", "score", gain)

    with stored_steps(spark) as checkpoint:
        vocabulary = _count_ngrams(
            texts, 1, _HashPartition(0, 1), shuffle_partitions(spark), discount=0
        )
        vocabulary = materialize(vocabulary, "words")
        (n_words,) = vocabulary.agg(*sum_columns("count")).first()
        log_unknown = -math.log(max(n_words - discount, 1))
        unigrams = vocabulary.withColumn("count", F.col("count") - discount).filter(
            "count > 0"
        )
        unigrams = unigrams.withColumn(
            "score", (F.log("count") + log_unknown).cast("float")
        )
        tables = [checkpoint(with_gain(unigrams, F.lit(log_unknown)))]
    n_shards = max(shuffle_partitions(spark), math.ceil(n_words / waves / SHARD_NGRAMS))
    for length in range(2, order + 1):
        with stored_steps(spark) as checkpoint:
            suffixes = tables[-1].select("ngram", "score").toDF("suffix", "fallback")
            ngrams = score_ngrams(length, tables[-1]).join(suffixes, "suffix")
            tables.append(checkpoint(with_gain(ngrams, F.col("fallback"))))
    return BackoffModel(tuple(tables), log_backoff, log_unknown)


def _hash_slot(hashes: np.ndarray) -> np.ndarray:
    return hashes >> 32 & (4 * COMMON_NGRAMS - 1)


def _broadcast_common_ngrams(ngrams: DataFrame) -> Broadcast:
    """Broadcast common hashes and gains by ``_hash_slot``. Collisions fall back to the join."""
    common = commonest(ngrams, COMMON_NGRAMS).select("ngram", "count", "gain").toArrow()
    common = common.sort_by("count")
    hashes = np.full(4 * COMMON_NGRAMS, -1)
    gains = np.zeros(4 * COMMON_NGRAMS, np.float32)
    slots = _hash_slot(common["ngram"].to_numpy())
    hashes[slots], gains[slots] = common["ngram"].to_numpy(), common["gain"].to_numpy()
    return ngrams.sparkSession.sparkContext.broadcast((hashes, gains))


def _base_scores(texts: DataFrame, model: BackoffModel, common: Broadcast) -> DataFrame:
    """Compute each document's ``n_words`` and its ``log_score`` using only the common n-grams."""
    order = len(model.tables)
    log_backoff = model.log_backoff
    log_unknown = model.log_unknown

    def score_common_ngrams(batches):
        hashes, gains = common.value
        for batch, words in _words(batches):
            sizes = np.bincount(words.row, minlength=len(batch))
            score = sizes * log_unknown
            for rows, ngrams, _, _ in _extract_ngrams(words, order):
                hits = np.flatnonzero(hashes[_hash_slot(ngrams)] == ngrams)
                score += np.bincount(rows, minlength=len(batch)) * log_backoff
                score += np.bincount(
                    rows[hits], gains[_hash_slot(ngrams[hits])], len(batch)
                )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": sizes, "log_score": score}
            )

    return texts.mapInArrow(
        score_common_ngrams, "doc_id long, n_words long, log_score double"
    )


def _explode_rare_ngrams(
    texts: DataFrame, order: int, wave: _HashPartition, common: Broadcast, n_shards: int
) -> DataFrame:
    """Return a (``doc_id``, ``ngram``) row for each n-gram in the wave that was not broadcast.

    The output is partitioned by ``shard``. N-grams are shuffled as arrays and exploded afterwards,
    which is much cheaper than shuffling one row per n-gram.
    """

    def pack_ngrams(batches):
        common_hashes, _ = common.value
        for batch, words in _words(batches):
            rare_ngrams = []
            for rows, hashes, _, _ in _extract_ngrams(words, order):
                indices = np.flatnonzero(wave.holds(hashes))
                indices = indices[
                    common_hashes[_hash_slot(hashes[indices])] != hashes[indices]
                ]
                rare_ngrams.append((rows[indices], hashes[indices]))
            rows, hashes = map(np.concatenate, zip(*rare_ngrams))
            shard = _shard_ids(hashes, n_shards).astype(np.min_scalar_type(n_shards))
            by_shard = np.argsort(shard, kind="stable")
            starts = find_run_starts(shard[by_shard])
            offsets = np.append(starts, len(shard)).astype(np.int32)
            packed = {
                "shard": shard[by_shard[starts]].astype(np.int32),
                "doc_ids": pa.ListArray.from_arrays(
                    offsets, batch["doc_id"].take(rows[by_shard])
                ),
                "ngrams": pa.ListArray.from_arrays(offsets, hashes[by_shard]),
            }
            yield pa.record_batch(packed)

    return (
        texts.mapInArrow(
            pack_ngrams, "shard int, doc_ids array<long>, ngrams array<long>"
        )
        .repartitionById(n_shards, "shard")
        .select("shard", "doc_ids", F.posexplode("ngrams").alias("at", "ngram"))
        .select("shard", F.get("doc_ids", "at").alias("doc_id"), "ngram")
    )


def _join_gains(asked: DataFrame, gains: DataFrame) -> DataFrame:
    """Join n-grams with their gains. Both sides must already be partitioned by ``shard``."""
    # Spark's fastest hash join needs a key that fits in 64 bits: use the shard and half the hash.
    hash32 = F.shiftright(F.shiftleft("ngram", 16), 32).cast("int")
    gains = (
        gains.withColumn("half", hash32)
        .withColumnRenamed("ngram", "known")
        .hint("shuffle_hash")
    )
    candidates = asked.withColumn("half", hash32).join(gains, ["shard", "half"])
    return candidates.filter(F.col("ngram").bitwiseXOR(F.col("known")) == 0)


def score_documents(docs: DataFrame, model: BackoffModel, waves: int = 3) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score`` (base e) and ``perplexity`` for each full text.

    Backoff scores are not probabilities, so perplexity is only useful for ranking: lower means more
    similar to the corpus. Null or empty text has no words, a score of 0 and a null perplexity. Rows
    with the same id, including null, are summed into one. Other columns are ignored, and empty
    input produces empty output.
    """
    spark = docs.sparkSession
    texts = docs.select(doc_id(), text_as_bytes())
    order = len(model.tables)
    ngrams = union_all(model.tables)
    n_shards = max(
        shuffle_partitions(spark), math.ceil(ngrams.count() / waves / SHARD_NGRAMS)
    )
    gains = ngrams.select(
        _shard_column("ngram", n_shards).alias("shard"), "ngram", "gain"
    )
    common = _broadcast_common_ngrams(ngrams)
    with stored_steps(spark) as checkpoint:
        parts = [_base_scores(texts, model, common)]
        for wave in (_HashPartition(i, waves) for i in range(waves)):
            lookup = gains.filter(wave.holds_column("ngram")).repartitionById(
                n_shards, "shard"
            )
            joined = _join_gains(
                _explode_rare_ngrams(texts, order, wave, common, n_shards), lookup
            )
            sums = joined.groupBy("doc_id").agg(F.sum("gain").alias("log_score"))
            parts.append(materialize(sums, "gains"))
        scores = (
            union_all(parts).groupBy("doc_id").agg(*sum_columns("n_words", "log_score"))
        )
        perplexity = F.exp(-F.try_divide("log_score", "n_words"))
        return checkpoint(scores.withColumn("perplexity", perplexity))
