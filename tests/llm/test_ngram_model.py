"""Test join-based n-gram backoff scores against a recursive reference implementation."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from flightloom.llm import ngram_model
from flightloom.llm.ngram_model import score_documents, train_backoff_model
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, create_df


def split_words(text):
    return tuple((text or "").encode().split())


def reference_scores(train_rows, eval_rows, order, discount):
    counts, total = Counter(), 0
    for words in (split_words(text) for _, text in train_rows):
        total += len(words)
        for size in range(1, order + 1):
            counts.update(words[i : i + size] for i in range(len(words) - size + 1))
    counts[()] = max(total, 1 + discount)

    def backoff_score(ngram):
        if not ngram:
            return 1 / (counts[()] - discount)
        if counts[ngram] > discount:
            return (counts[ngram] - discount) / (counts[ngram[:-1]] - discount)
        return 0.4 * backoff_score(ngram[1:])

    word_counts, scores = Counter(), Counter()
    for doc_id, text in eval_rows:
        words = split_words(text)
        word_counts[doc_id] += len(words)
        ends = range(1, len(words) + 1)
        scores[doc_id] += sum(
            math.log(backoff_score(words[max(end - order, 0) : end])) for end in ends
        )
    return {
        doc_id: (
            num_words,
            scores[doc_id],
            math.exp(-scores[doc_id] / num_words) if num_words else None,
        )
        for doc_id, num_words in word_counts.items()
    }


def assert_scores(spark, train_rows, eval_rows, order, leave_one_out):
    model = train_backoff_model(
        make_documents_df(spark, train_rows), order, leave_one_out=leave_one_out
    )
    actual = score_documents(
        make_documents_df(spark, eval_rows), model, waves=2
    ).collect()
    expected = reference_scores(train_rows, eval_rows, order, int(leave_one_out))
    assert len(actual) == len(expected)
    for doc_id, *values in actual:
        approx_expected = pytest.approx(
            expected[doc_id], rel=1e-5, abs=1e-6 * values[0]
        )
        assert tuple(values) == (approx_expected if values[0] else expected[doc_id])
    return {row.doc_id: row.perplexity for row in actual}


@pytest.mark.parametrize(("order", "common_ngrams"), [(1, 2**18), (3, 4), (3, 2**18)])
def test_leave_one_out_scores_match_reference(spark, monkeypatch, order, common_ngrams):
    monkeypatch.setattr(ngram_model, "COMMON_NGRAMS", common_ngrams)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n, 30) for n in range(120))]
    texts += [generate_text(1, 30_000), "hot pair " * 9000]
    rows = [*enumerate(texts), (4, "two words"), (5, "the same id"), (None, "no id")]
    assert_scores(spark, rows, rows, order, leave_one_out=True)


def test_perplexity_decreases_with_similarity_to_training_corpus(spark):
    train_rows = [(n, generate_text(n, 200, 300)) for n in range(10)]
    words = train_rows[0][1].split()[20:120]
    shuffled = random.Random(1).sample(words, len(words))
    eval_rows = [
        (1, " ".join(words)),
        (2, " ".join(shuffled)),
        (3, "wholly unknown words"),
    ]
    perplexity = assert_scores(
        spark, train_rows, eval_rows, order=4, leave_one_out=False
    )
    assert perplexity[1] < perplexity[2] < perplexity[3]


def test_ngrams_are_exploded_only_after_shuffle(spark, monkeypatch, capsys):
    original_materialize = ngram_model.materialize

    def explain_and_materialize(df, label):
        if label == "gains":
            df.explain()
        return original_materialize(df, label)

    monkeypatch.setattr(ngram_model, "materialize", explain_and_materialize)
    monkeypatch.setattr(ngram_model, "SHARD_NGRAMS", 50)
    rows = [(n, generate_text(n, 100, 300)) for n in range(5)]
    assert_scores(spark, rows, rows, order=2, leave_one_out=False)
    plans = capsys.readouterr().out
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plans) == ["doc_id"] * 2
    assert re.findall("Generate|MapInArrow", plans) == ["Generate", "MapInArrow"] * 2


def test_sharded_ngram_join_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "commonest", lambda entries, _: entries.limit(0))
    monkeypatch.setattr(ngram_model, "SHARD_NGRAMS", 50)
    rows = [
        *((n, generate_text(n, 100, 300)) for n in range(5)),
        (None, "no id"),
        (1, "the same id"),
    ]
    assert_scores(spark, rows, rows, order=2, leave_one_out=False)


def test_sort_and_join_distinguish_hashes_differing_in_few_bits(spark):
    hashes = np.array([2**62 + 1, 3, -1, 2, 3, -(2**63), 2**62, -2, 2])
    sorted_hashes, order = ngram_model._sort_hashes(hashes)
    assert sorted_hashes.tolist() == hashes[order].tolist() == sorted(hashes.tolist())
    assert sorted(order) == list(range(len(hashes)))

    ngrams_df = create_df(
        spark, "shard int, ngram long", [(0, 2), (0, 3), (0, 2**50 + 3)]
    )
    gains_df = create_df(spark, "shard int, ngram long, gain double", [(0, 3, 0.5)])
    assert_same_rows(
        ngram_model._join_gains(ngrams_df, gains_df).select("ngram", "gain"), [(3, 0.5)]
    )


def test_empty_training_corpus_treats_all_words_as_out_of_vocabulary(spark):
    assert_scores(
        spark, [], [(1, "some words"), (2, None)], order=2, leave_one_out=True
    )
