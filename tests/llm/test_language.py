"""Test language identification against unhashed naive Bayes and check held-out accuracy."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightloom.llm import language
from flightloom.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from flightloom.llm.queries import language_predictions, read_corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_same_rows, create_df

# Synthetic training sentences.
EXAMPLES = [
    ("en", "The weather is fine, and the train is late."),
    ("en", "Which of these things were thrown away?"),
    ("de", "Das Wetter ist schön und der Zug kommt spät."),
    ("ru", "Погода хорошая, а поезд опаздывает."),
    (None, "no label"),
    ("fr", None),
]


@pytest.fixture
def model(spark):
    """Train a model with enough hash buckets to avoid n-gram collisions in these tests."""
    return train_language_model(
        create_df(spark, "lang string, text string", EXAMPLES), bucket_bits=22
    )


def count_ngrams(text):
    normalised = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return Counter(
        normalised[i : i + n]
        for n in (1, 2, 3, 4)
        for i in range(len(normalised) - n + 1)
    )


def plain_bayes(text):
    examples = [example for example in EXAMPLES if None not in example]
    counts = {lang: Counter() for lang, _ in examples}
    for lang, example in examples:
        counts[lang] += count_ngrams(example)
    vocab = set().union(*counts.values())
    joint = {}
    for lang, lang_counts in counts.items():
        total = lang_counts.total() + 0.1 * len(vocab)
        log_probs = (
            n * math.log((lang_counts[g] + 0.1) / total)
            for g, n in count_ngrams(text).items()
            if g in vocab
        )
        joint[lang] = sum(label == lang for label, _ in examples) * math.exp(
            sum(log_probs) / 4
        )
    best_lang = max(joint, key=joint.get)
    return best_lang, pytest.approx(joint[best_lang] / sum(joint.values()), abs=1e-5)


@pytest.mark.parametrize("block", [7, 2**18])
def test_scores_match_reference_naive_bayes_for_any_block_size(
    spark, request, monkeypatch, block
):
    monkeypatch.setattr(language, "_BLOCK", block)
    texts = ["is", "ist", "WETTER!", "the zug", "поезд 12 late", "e", "schön, 3 things"]
    docs = make_documents_df(spark, list(enumerate(texts)), partitions=1)
    predictions = identify_language(docs, request.getfixturevalue("model")).collect()
    assert [row[1:] for row in sorted(predictions)] == list(map(plain_bayes, texts))


def test_handles_edge_case_documents(spark, model):
    mostly_german = "the weather " * 1000 + "der Zug ist spät " * 100_000
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 + 3 = ½ Ⅷ"]),
        (None, mostly_german),
        (3, "x"),
    ]
    predictions = identify_language(make_documents_df(spark, rows), model).collect()
    has_letter = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert_same_rows(
        [(doc_id, lang != "und") for doc_id, lang, _ in predictions], has_letter
    )
    assert all(
        0 <= score <= 1 and (lang == "und") == (score == 0)
        for _, lang, score in predictions
    )
    assert (None, "de", 1.0) in predictions


def test_filter_returns_high_confidence_rows_unchanged(spark, model):
    docs = make_documents_df(
        spark, [(1, "the train is late"), (2, "der Zug ist spät"), (3, "1"), (4, "中")]
    )
    assert_same_rows(filter_by_language(docs, model), docs.filter("doc_id < 3"))
    assert_same_rows(
        filter_by_language(docs, model, ("de",)), docs.filter("doc_id = 2")
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        create_df(spark, "lang string, text string", [("b", "x"), ("a", "x")])
    )
    assert_same_rows(
        identify_language(make_documents_df(spark, [(1, "x")]), tied_model),
        [(1, "a", 0.5)],
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(create_df(spark, "lang string, text string", []))
    assert_same_rows(
        identify_language(make_documents_df(spark, [(1, "word")]), empty_model),
        [(1, "und", 0.0)],
    )
    assert (
        filter_by_language(
            make_documents_df(spark, [(1, "word")]), empty_model
        ).collect()
        == []
    )
    assert identify_language(make_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy_is_high_without_label_leakage(spark, data_root, tmp_path):
    sample_dir = str(data_root / "sf0.01")
    docs = read_corpus(spark, sample_dir)
    predictions = language_predictions(spark, sample_dir)
    held_out = predictions.filter("held_out").join(docs, "doc_id")
    assert (
        held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.97
    )

    corrupted_label = F.expr("IF(crc32(BINARY(STRING(doc_id))) % 4 = 2, 'leak', lang)")
    docs.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(language_predictions(spark, str(tmp_path)), predictions)
