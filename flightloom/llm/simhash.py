"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints within Hamming distance d match in at least one of any d + 1 disjoint bit blocks
(Manku, Jain and Das Sarma, 2007), so a self-join on blocks finds every near-duplicate pair.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.llm.columns import document_key, text_as_bytes
from flightloom.llm.components import min_per_component
from flightloom.llm.steps import stored_steps
from flightloom.operators.frames import union_all
from flightloom.sources.scratch import materialize

HASH_SEED = 42

MAX_BUCKET_SIZE = 256
"""Maximum number of fingerprints in a self-joined bucket. Larger buckets are split further."""

_SHINGLE_BATCH_SIZE = 2**15


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * counts > n_shingles).view(np.int64).item()


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full ``text`` as a signed long.

    Shingles are space-joined word n-grams, ASCII-lowercased and not deduplicated. Text with fewer
    than ``shingle_words`` words forms one shingle. A bit is 1 if it is set in more than half of
    the shingles' XXH64 hashes, so null or blank text hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_as_bytes())


def _mask_refinement_map(masks: list[int], n_blocks: int) -> Column:
    """Map each mask to its refinements, each of which adds one block of the unmasked bits."""
    entries = []
    for mask in masks:
        free_bits = [1 << bit for bit in range(63) if not mask >> bit & 1] + [
            -(2**63)
        ] * (mask >= 0)
        refined = ", ".join(
            f"{mask | sum(free_bits[i::n_blocks])}L" for i in range(n_blocks)
        )
        entries.append(f"{mask}L, array({refined})")
    return F.expr(f"map({', '.join(entries)})")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Find all pairs ``(a, b)`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair may appear once per shared block. Fingerprints in an oversized bucket differ only
    outside its block, so the pigeonhole principle applies again to the remaining bits. Buckets are
    split until all are small enough, which bounds the comparisons per row without missing pairs.
    """
    join_keys = ["mask", "block"]
    # An oversized bucket has more than max_distance unmasked bits, so every split makes progress.
    is_oversized = F.col("count") > max(max_bucket, 2**max_distance)
    members, masks = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ), [0]
    pairs = []
    while masks:
        refined = F.explode(
            _mask_refinement_map(masks, max_distance + 1)[F.col("mask")]
        ).alias("mask")
        members = members.select("fingerprint", refined)
        if pairs:
            members = members.distinct()
        members = members.withColumn(
            "block", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = materialize(
            members.groupBy(*join_keys).count().filter("count > 1"), "bucket-sizes"
        )
        members = materialize(members.join(sizes, join_keys), "buckets")

        small = members.filter(~is_oversized).select(*join_keys, "fingerprint")
        distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
        candidates = small.toDF(*join_keys, "a").join(
            small.toDF(*join_keys, "b"), join_keys
        )
        pairs.append(
            candidates.filter("a < b").filter(distance <= max_distance).select("a", "b")
        )

        members = members.filter(is_oversized)
        masks = [mask for (mask,) in members.select("mask").distinct().collect()]
    return union_all(pairs)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
):
    """Cluster document fingerprints into connected components.

    Returns two DataFrames: each row's ``key`` and ``fingerprint``, and the minimum key (``first``)
    in each fingerprint's component.
    """
    columns = document_key().alias("key"), fingerprint(shingle_words).alias(
        "fingerprint"
    )
    hashes = materialize(docs.select(*columns), "fingerprints")
    nodes = materialize(
        hashes.groupBy("fingerprint").agg(F.min("key").alias("first")), "classes"
    )
    edges = find_near_duplicate_pairs(nodes, max_distance, max_bucket)
    return hashes, min_per_component(nodes, edges, "fingerprint", "first")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is labeled with its smallest id. Fingerprints are deduplicated first, so
    identical ones share a node. Texts without words all have fingerprint 0 and are grouped together.

    The output has one row per input row, including duplicates. Null ids are clustered normally but
    never label a component with a non-null id. Other columns are ignored. Empty input gives empty
    output.
    """
    with stored_steps(docs.sparkSession) as checkpoint:
        hashes, components = _cluster_fingerprints(
            docs, shingle_words, max_distance, max_bucket
        )
        result = hashes.join(materialize(components, "groups"), "fingerprint").select(
            "key.doc_id",
            F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
            F.col("first.doc_id").alias("component_id"),
        )
        return checkpoint(result)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``group_near_duplicates`` component, with all columns.

    Keeps the row with the smallest id. If that row is duplicated, an arbitrary copy is kept.
    """
    with stored_steps(docs.sparkSession) as checkpoint:
        _, components = _cluster_fingerprints(
            docs, shingle_words, max_distance, max_bucket
        )
        min_keys = checkpoint(components.select(F.col("first").alias("key")).distinct())
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = (
        keyed_docs.join(min_keys, "key")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated.select("row.*")
