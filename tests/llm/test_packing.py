"""Tests for sequence packing: plan completeness, packing efficiency and token preservation."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightloom.llm.pack_plan import (
    enumerate_patterns,
    fit_repeat_counts,
    plan_patterns,
)
from flightloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from flightloom.llm.queries import (
    BYTE_TOKENIZER,
    PACKING_TOKENIZER,
    packed_sequences,
    read_corpus,
)
from flightloom.llm.tokens import TextEncoder, read_tokenizer, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_pieces(rows, capacity, tokenizer_name=PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def assert_tightly_packed(packed_rows, capacity, spare_sequences=0):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= -(-sum(sequence_lengths.values()) // capacity) + spare_sequences
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_plan_uses_every_piece_exactly_once(counts):
    used_counts = Counter()
    for pattern, repeats in plan_patterns(np.array([0, *counts])).items():
        assert 0 < sum(pattern) <= len(counts) and repeats > 0
        for length in pattern:
            used_counts[length] += repeats
    assert [used_counts[length + 1] for length in range(len(counts))] == counts


def test_least_squares_outperforms_greedy_packing():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    patterns = enumerate_patterns(histogram, max_pieces=4, branching=8)
    repeat_counts = dict(
        zip(map(tuple, patterns.tolist()), fit_repeat_counts(patterns, histogram))
    )
    assert repeat_counts == pytest.approx(
        {(51, 26, 23, 0): 600, (27, 27, 23, 23): 300}, abs=0.1
    )
    assert plan_patterns(histogram).total() == 900


@pytest.mark.parametrize("documents_each", [1, 10**7])
def test_realistic_histogram_packs_close_to_lower_bound(documents_each):
    lengths = np.random.default_rng(1).lognormal(4.5, 1, 20_000).astype(int) % 512 + 1
    plan = plan_patterns(np.bincount(lengths, minlength=513) * documents_each)
    assert plan.total() <= 1.001 * lengths.sum() * documents_each / 512


def test_text_encoder_matches_tokenizers_library():
    rng = random.Random(1)
    path = tokenizer_path(PACKING_TOKENIZER)
    fragments = [
        *"  \n.,!:#]'sSaZéÉßÿ×Σ1<|>\u0301\u00a0\x1f😀",
        "<|endoftext|>",
        "<|EndOfText|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    ids, offsets = TextEncoder(read_tokenizer(path)).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]


def test_packed_sequences_preserve_all_tokens(spark, monkeypatch):
    monkeypatch.setattr("flightloom.llm.tokens.MAX_REMEMBERED_WORDS", 50)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n % 25) for n in range(300)),
        generate_text(1, 20_000),
    ]
    texts += ["a " * size for size in (62, 63, 64, 127)] + ["the same"] * 150
    rows = [*enumerate(texts), (3, "x"), (3, "other"), (None, "no id")]
    pieces_df = chunk_documents(
        make_documents_df(spark, rows),
        tokenizer_path(PACKING_TOKENIZER),
        1,
        capacity=64,
    )
    extra_columns_df = with_conflicting_columns(pieces_df).selectExpr(
        "*", "map(1, 2) AS unsortable"
    )
    packed_df = pack_pieces(extra_columns_df, capacity=64)
    actual = packed_df.collect()
    assert_same_rows(
        [(*row[:4], bytes(row.ids)) for row in actual], reference_pieces(rows, 64)
    )
    assert_tightly_packed(actual, 64, spare_sequences=2)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(row.ids) for row in actual
    )
    for row in actual:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_sample_corpus_packs_into_minimum_sequence_count(spark, data_root):
    sample_dir = str(data_root / "sf0.001")
    rows = read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    actual = packed_sequences(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 4096)
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    assert_tightly_packed(actual, 4096)


def test_empty_corpus(spark):
    pieces_df = chunk_documents(
        make_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER), 1
    )
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []


def test_chunking_with_case_and_whitespace_preserving_tokenizer(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    actual = chunk_documents(
        make_documents_df(spark, rows), tokenizer_path(BYTE_TOKENIZER), 1, 9
    ).collect()
    expected = reference_pieces(rows, 9, BYTE_TOKENIZER)
    assert_same_rows([(*row[:4], bytes(row.ids)) for row in actual], expected)


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )
