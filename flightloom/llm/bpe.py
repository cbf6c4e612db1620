"""Byte-level BPE encoding via a word lookup table, and decoding via a vocabulary join.

Tasks split texts into words, Spark counts them, and each distinct word is tokenized once. The most
frequent words are resolved from a size-limited broadcast, so hot keys are never shuffled. The rest
use a shuffle join.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.llm.batches import (
    to_binary_array,
    expand_counts,
    flatten_bytes,
    sizes_to_offsets,
    split_text_batches,
    rebatch_by_group,
)
from flightloom.llm.columns import doc_id
from flightloom.llm.frequent import commonest
from flightloom.llm.steps import run_in_batches, stored_steps
from flightloom.llm.tokens import WordEncoder, load_tokenizer, read_tokenizer
from flightloom.session import session_settings, shuffle_partitions

_PUNCTUATION = b".,;:!?"

# Non-ASCII whitespace characters from any Unicode version, and their UTF-8 encodings as integers.
_UNICODE_SPACES = [
    *"\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000",
    *map(chr, range(8192, 8204)),
]
_UNICODE_SPACE_BYTES = [
    int.from_bytes(space.encode(), "big") for space in _UNICODE_SPACES
]

MAX_COMMON_WORDS = 200_000
MAX_COMMON_WORD_BYTES = 64
"""Limits on the number of broadcast words and the byte length of each."""

_BATCH_BYTES = 2**22

# Single-token rows are tiny. Unless batches are limited by row count only, Spark recomputes the
# batch size after every row, which costs ten times as much as all other work.
TOKEN_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100000",
}


@dataclass(frozen=True)
class WordTable:
    """Lookup table from each distinct ``word`` in a corpus to its token ``ids``.

    ``common`` is a size-limited subset of the most frequent words. ``marks`` holds the punctuation
    used to split the words.
    """

    words: DataFrame
    common: DataFrame
    marks: bytes = _PUNCTUATION

    @cached_property
    def shared_common(self) -> Broadcast:
        """Broadcast variable holding the common words and their token ids as two Arrow arrays."""
        columns = self.common.select("word", "ids").toArrow().columns
        arrays = [column.combine_chunks() for column in columns]
        return self.common.sparkSession.sparkContext.broadcast(arrays)


def _read_byte_level_tokenizer(tokenizer_file: str) -> str:
    definition = read_tokenizer(tokenizer_file)
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if pre_tokenizer.get("type") != "ByteLevel" or config["normalizer"] or not is_plain:
        raise ValueError(
            "Words can be encoded apart only for a plain byte-level tokenizer."
        )
    return definition


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("text").alias("text")


def _split_words(texts: pa.Array, punctuation: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with each text's offsets into it.

    A word ends where ASCII whitespace follows non-whitespace, or where a ``punctuation`` character
    follows an ASCII letter. The tokenizer always splits at these positions too.
    """
    data, offsets = flatten_bytes(texts)
    before, after = data[:-1], data[1:]
    at_space = (after == ord(" ")) | ((after >= ord("\t")) & (after <= ord("\r")))
    at_punctuation = np.zeros(len(after), bool)
    for mark in punctuation:
        at_punctuation |= after == mark
    lower = before | 0x20
    after_letter = (lower >= ord("a")) & (lower <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (at_space & (before > ord(" "))) | (
        at_punctuation & after_letter
    )

    ambiguous = np.flatnonzero(at_space & (before > 0x7F)) + 1
    suffix = sum(data[ambiguous - 1 - i].astype(np.int32) << 8 * i for i in range(3))
    is_boundary[ambiguous] = ~np.isin(
        [suffix, suffix & 0xFFFF], _UNICODE_SPACE_BYTES
    ).any(axis=0)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), boundaries.searchsorted(
        offsets
    )


def build_word_table(
    docs: DataFrame, tokenizer_file: str, max_common_words: int = MAX_COMMON_WORDS
) -> WordTable:
    """Encode each distinct word in ``docs`` once and materialize the lookup table."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        _read_byte_level_tokenizer(tokenizer_file)
    )
    special_chars = "".join(
        token["content"] for token in json.loads(definition.value)["added_tokens"]
    )
    # Special tokens only match within a single word, so do not split on punctuation they contain.
    punctuation = _PUNCTUATION.translate(None, special_chars.encode())

    def count_words(batches):
        for batch in split_text_batches(batches, _BATCH_BYTES):
            words, _ = _split_words(batch["text"], punctuation)
            yield pa.record_batch(pc.value_counts(words).flatten(), ["word", "n"])

    def encode_words(batches):
        encode = WordEncoder(load_tokenizer(definition.value))
        for batch in batches:
            ids = map(encode, batch["word"].to_pylist())
            yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    with stored_steps(spark) as store:
        partial_counts = docs.select(_valid_utf8_text()).mapInArrow(
            count_words, "word string, n long"
        )
        counts = partial_counts.groupBy("word").agg(F.sum("n").alias("count"))
        words = store(
            counts.mapInArrow(encode_words, "word string, count long, ids array<int>")
        )
        short_words = words.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
        common_words = store(commonest(short_words, max_common_words).drop("count"))
        return WordTable(words.drop("count"), common_words, punctuation)


def _explode_rare_words(texts: DataFrame, word_table: WordTable) -> DataFrame:
    """Emit one row per rare ``word`` plus a final row per text, numbered by ``position``.

    Common words are resolved from the broadcast and get no rows of their own. Each row's
    ``leading`` column holds the token ids of the common words directly before it.
    """
    common_broadcast = word_table.shared_common
    punctuation = word_table.marks

    def look_up_common_words(batches):
        common_words, common_ids = common_broadcast.value
        for batch in split_text_batches(batches, _BATCH_BYTES):
            words, doc_offsets = _split_words(batch["text"], punctuation)
            ids = common_ids.take(pc.index_in(words, common_words))
            rare_indices = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
            rare_counts = np.diff(rare_indices.searchsorted(doc_offsets))
            row_indices, positions = expand_counts(rare_counts + 1)
            is_last = positions == rare_counts[row_indices]
            ends = doc_offsets[row_indices + 1]
            ends[~is_last] = rare_indices
            segments = {
                "doc_id": batch["doc_id"].take(row_indices),
                "checksum": batch["checksum"].take(row_indices),
                "position": positions.astype(np.int32),
                "word": words.take(pa.array(ends, mask=is_last)),
                "leading": pa.ListArray.from_arrays(
                    ids.offsets.take(np.r_[0, ends]), ids.values
                ),
            }
            yield pa.record_batch(segments)

    schema = "doc_id long, checksum int, position int, word string, leading array<int>"
    return texts.mapInArrow(look_up_common_words, schema)


def encode_documents(docs: DataFrame, word_table: WordTable) -> DataFrame:
    """Encode each full text as token ``ids``, matching the tokenizer with no special tokens added.

    ``word_table`` must be built from a superset of ``docs``. Rows are deduplicated on ``doc_id``
    and ``text``, treating a null id like any other value. A null or empty text yields no tokens.
    Other columns are ignored, and empty input produces empty output.

    The result is lazy and is best computed under ``TOKEN_ROW_SETTINGS``, as ``encode_corpus`` does.
    """
    doc_keys = ["doc_id", "checksum"]
    segments = _explode_rare_words(
        docs.select(doc_id(), F.hash("text").alias("checksum"), _valid_utf8_text()),
        word_table,
    )

    # Salt the join key of segments without a rare word to avoid skew. It never matches a real word.
    salted_key = F.format_string("no word %d", F.hash(*doc_keys, "position"))
    lookup = word_table.words.withColumnRenamed("word", "key")
    joined = segments.withColumn("key", F.coalesce("word", salted_key)).join(
        lookup, "key", "left"
    )
    lookup_error = F.raise_error(
        F.concat(F.lit("The word table lacks the word: "), F.col("word"))
    )
    word_ids = F.when(F.col("word").isNull(), F.array()).otherwise(
        F.coalesce("ids", lookup_error)
    )
    encoded_segments = joined.select(
        *doc_keys, "position", F.concat("leading", word_ids).alias("ids")
    )

    sorted_segments = F.sort_array(F.collect_set(F.struct("position", "ids")))
    partitioned = encoded_segments.repartition(
        shuffle_partitions(docs.sparkSession), *doc_keys
    )
    encoded = partitioned.groupBy(*doc_keys).agg(
        F.flatten(sorted_segments["ids"]).alias("ids")
    )
    return encoded.drop("checksum")


def build_vocab_table(spark: SparkSession, tokenizer_file: str) -> DataFrame:
    """Build a table mapping each token ``id`` of a byte-level tokenizer to its ``piece`` bytes."""
    # Byte-level vocabularies map printable Latin-1 bytes to themselves, the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    char_to_byte = dict(
        zip(
            map(chr, [*printable, *range(256, 256 + len(unprintable))]),
            printable + unprintable,
        )
    )

    config = json.loads(_read_byte_level_tokenizer(tokenizer_file))
    vocab = {
        idx: bytes(map(char_to_byte.get, token))
        for token, idx in config["model"]["vocab"].items()
    }
    vocab |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    columns = {
        "id": pa.array(vocab.keys(), pa.int32()),
        "piece": pa.array(vocab.values()),
    }
    return spark.createDataFrame(pa.table(columns))


def _document_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(batch["row"].is_valid().to_numpy(zero_copy_only=False))


def _join_pieces(batches):
    for batch, doc_offsets in rebatch_by_group(batches, _document_starts):
        data, offsets = flatten_bytes(batch["piece"])
        texts = to_binary_array(data, offsets[doc_offsets]).to_pylist()
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        yield pa.record_batch(
            {"row": batch["row"].take(doc_offsets[:-1]).flatten(), "text": decoded}
        )


def decode_documents(encoded: DataFrame, vocab: DataFrame) -> DataFrame:
    """Replace each row's ``ids`` with decoded ``text`` by joining a ``build_vocab_table`` result.

    The vocabulary is broadcast, which avoids a shuffle and keeps each row's tokens contiguous and
    in order. Special tokens are decoded literally, unknown and null ids are skipped, invalid UTF-8
    becomes U+FFFD, and a null or empty array yields an empty string. Other columns are passed
    through, and at least one is required.

    The result is lazy and is best computed under ``TOKEN_ROW_SETTINGS``, as ``decode_corpus`` does.
    """
    passthrough = F.struct("*").dropFields("ids", "text").alias("row")
    tokens = encoded.select(
        passthrough, F.posexplode_outer("ids").alias("position", "id")
    )
    is_first = F.coalesce("position", F.lit(0)) == 0
    # Attach the passthrough columns to each row's first token only. The array is null for the rest.
    pieces = tokens.join(F.broadcast(vocab), "id", "left").select(
        F.when(is_first, F.array("row")).alias("row"), "piece"
    )
    schema = tokens.select("row", F.lit("").alias("text")).schema.toNullable()
    return pieces.mapInArrow(_join_pieces, schema).select("row.*", "text")


def encode_corpus(
    docs: DataFrame,
    tokenizer_file: str,
    num_batches: int = 5,
    then: Callable[[DataFrame], DataFrame] = lambda encoded: encoded,
) -> DataFrame:
    """Build the word table, run ``encode_documents`` in batches and materialize the result.

    ``then`` is an optional transform applied to each encoded batch before it is materialized.
    """
    spark = docs.sparkSession
    with stored_steps(spark) as store:
        word_table = build_word_table(docs, tokenizer_file)
        with session_settings(spark, TOKEN_ROW_SETTINGS):
            return run_in_batches(
                docs,
                lambda df: store(then(encode_documents(df, word_table))),
                num_batches,
            )


def decode_corpus(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run ``decode_documents`` and materialize the result."""
    spark = encoded.sparkSession
    with stored_steps(spark) as store, session_settings(spark, TOKEN_ROW_SETTINGS):
        return store(
            decode_documents(encoded, build_vocab_table(spark, tokenizer_file))
        )
