"""Test the run-length index and substring deduplication against brute-force references."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightloom.llm import repeats
from flightloom.llm.batches import sizes_to_offsets
from flightloom.llm.repeats import find_repeats, remove_repeats
from flightloom.llm.run_index import RunLengthIndex
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows


def build_index(segments):
    data = np.frombuffer(b"".join(segments), np.uint8)
    return RunLengthIndex.build(
        data, sizes_to_offsets([len(segment) for segment in segments])
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 1, 255]), max_size=40).map(bytes), min_size=1
    )
)
def test_matching_statistics(segments):
    suffixes = [
        segment[start:] for segment in segments for start in range(len(segment))
    ]
    expected = [
        max(
            (len(commonprefix([a, b])) for j, b in enumerate(suffixes) if j != i),
            default=0,
        )
        for i, a in enumerate(suffixes)
    ]
    assert build_index(segments).matching_statistics().tolist() == expected


def test_duplicate_segments_do_not_increase_run_count():
    segment = generate_text(1, 50).encode()
    assert len(build_index([segment] * 100).runs) == len(build_index([segment]).runs)


def assert_matches_reference(spark, rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = True
        runs = (
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeat
        )
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, "u1")[~repeat_mask].tobytes(),
            )
        )
    actual = find_repeats(make_documents_df(spark, rows), window).collect()
    assert_same_rows(
        [
            (doc_id, size, tuple(spans), bytes(retained))
            for doc_id, size, spans, retained in actual
        ],
        expected,
    )


def test_finds_shared_passages_duplicates_and_periodic_text(spark):
    passage = generate_text(1, 60).encode().hex()
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text + long_text[5000:5300],
        *[generate_text(3, 100)] * 2,
        generate_text(4, 300),
    ]
    texts += [f"{a}{passage[:200]}{b}" for a, b in ("<>", "[]")]
    texts += [f"{a}{passage[300:499]}{b}" for a, b in ("<>", "[]")]
    texts += [passage[500:620], passage[620:740], passage[500:740]]
    texts += ["a" * 200, "b" * 201, "c" * 70_000, "é" * 101, "xyz" * 67, "uvw" * 68]
    texts += [
        (generate_text(period, 99)[:period] * 40)[: 215 + period]
        for period in range(7, 260, 9)
    ]
    duplicate_row = (900, generate_text(5, 50))
    rows = [*enumerate(texts), duplicate_row, duplicate_row]
    rows += [(900, generate_text(6, 50)), (None, passage[:250])]
    assert_matches_reference(spark, rows, 200)


@pytest.mark.parametrize("window", [1, 5, 16])
def test_finds_dense_repeats_in_binary_alphabet(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", k=rng.randrange(4 * window)))
        for _ in range(2 * window)
    ]
    assert_matches_reference(spark, list(enumerate([*texts, "c"])), window)


def test_splitting_skewed_groups_preserves_exact_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "INDEX_BYTES", 2000)
    monkeypatch.setattr("flightloom.llm.run_index.MAX_SYMBOLS", 4100)
    shared_passages = generate_text(0, 40), generate_text(1, 40)[:150]
    texts = [
        f"{generate_text(n % 50, 9)} {shared_passages[n % 2]} {generate_text(n % 49, 9)}"
        for n in range(2, 160)
    ]
    assert_matches_reference(
        spark, list(enumerate([*texts, *[generate_text(7, 60)] * 50])), 200
    )


def test_removal_preserves_rows_schema_and_utf8_boundaries(spark):
    passage = generate_text(1, 50)
    unchanged_rows = [(4, None), (5, "ok")]
    # In UTF-8, "é" and "©" share their last byte, and "é" and "è" share their first.
    input_rows = [
        (1, f"one é{passage}é!"),
        (2, f"two ©{passage}è?"),
        (3, passage),
        *unchanged_rows,
    ]
    expected = [(1, "one !"), (2, "two ?"), (3, ""), *unchanged_rows]
    actual_df = remove_repeats(make_documents_df(spark, input_rows))
    assert actual_df.dtypes == make_documents_df(spark, expected).dtypes
    assert_same_rows(actual_df, make_documents_df(spark, expected))


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 200))]], ids=["no documents", "no repeats"]
)
def test_input_without_repeats(spark, rows):
    assert_matches_reference(spark, rows, 200)
