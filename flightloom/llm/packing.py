"""Pack tokenized documents into training sequences with minimal padding.

Only the histogram of piece lengths is collected to the driver. The resulting plan maps each length
and rank to a sequence slot, so pieces are assigned with a window rank and a join.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightloom.llm.batches import (
    to_binary_array,
    expand_counts,
    sizes_to_offsets,
    split_text_batches,
)
from flightloom.llm.columns import doc_id
from flightloom.llm.pack_plan import Pattern, plan_patterns
from flightloom.llm.steps import stored_steps
from flightloom.llm.tokens import TextEncoder, read_tokenizer
from flightloom.session import shuffle_partitions

SEQUENCE_TOKENS = 4096

_SLOT_COLUMNS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and the token ``ids`` as little-endian 32-bit integers. Null or empty text yields only the EOS
    token. Each input row is chunked independently, regardless of its id. Other columns are ignored.
    """
    # Workers reuse the broadcast value across tasks, which preserves the encoder's word cache.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"file": read_tokenizer(tokenizer_file)}
    )

    def tokenize(batches):
        if "encoder" not in shared.value:
            shared.value["encoder"] = TextEncoder(shared.value["file"])
        encoder = shared.value["encoder"]
        for batch in split_text_batches(batches, 5 * 2**20):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            sizes = np.diff(offsets) + 1
            rows, pieces = expand_counts(-(-sizes // capacity))
            lengths = np.minimum(sizes[rows] - pieces * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": pieces.astype(np.int32),
                    "start": pieces * capacity,
                    "length": lengths,
                    "ids": to_binary_array(ids, 4 * sizes_to_offsets(lengths)),
                }
            )
        pa.default_memory_pool().release_unused()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    texts = docs.select(doc_id(), F.make_valid_utf8("text").alias("text"))
    return texts.mapInArrow(tokenize, schema)


def _build_slot_table(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build one row per pattern and length, mapping a rank range to sequences and offsets."""
    rows, next_rank, n_sequences = [], Counter(), 0
    for pattern, repeats in plan.items():
        offset = 0
        for length, count in Counter(pattern).items():
            end_rank = next_rank[length] + repeats * count
            rows.append(
                (length, next_rank[length], end_rank, count, n_sequences, offset)
            )
            next_rank[length] = end_rank
            offset += length * count
        n_sequences += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other
    columns pass through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate rows each get their own slot, and empty input produces empty output. Pieces are ranked
    within hash buckets to avoid skew when one length dominates.
    """
    spark = pieces.sparkSession
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), 4 * shuffle_partitions(spark)).alias(
        "bucket"
    )
    pieces = pieces.drop("sequence_id", "offset")
    sort_cols = [
        name for name, dtype in pieces.dtypes if not re.search("map<|variant", dtype)
    ]
    with stored_steps(spark) as checkpoint:
        pieces = checkpoint(pieces.select("length", bucket, F.struct("*").alias("row")))
        length_window = Window.partitionBy("length").orderBy("bucket")
        rank_offset = (F.sum("count").over(length_window) - F.col("count")).alias(
            "before"
        )
        bucket_counts = pieces.groupBy("length", "bucket").count()
        bucket_offsets = checkpoint(
            bucket_counts.select("length", "bucket", rank_offset)
        )

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().take(capacity + 1):
        if length is None or not 1 <= length <= capacity:
            raise ValueError(
                f"A piece of length {length} fits no sequence of {capacity} tokens."
            )
        histogram[length] = count
    slots = _build_slot_table(spark, plan_patterns(histogram))

    window = Window.partitionBy("length", "bucket").orderBy(
        [F.col("row")[c] for c in sort_cols]
    )
    rank = F.col("before") + F.row_number().over(window) - 1
    return (
        pieces.join(bucket_offsets, ["length", "bucket"])
        .withColumn("rank", rank)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing the pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    columns = F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.offset").alias(
        "offsets"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select("sequence_id", ids.alias("ids"), *columns)
