"""Test quality counts against a reference implementation, and threshold bands on synthetic text."""

import base64
import random
import re
from collections import Counter

from flightloom.llm.quality import assess_quality, drop_low_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def generate_base64_noise(seed, num_lines):
    rng = random.Random(seed)
    return "\n".join(
        base64.b64encode(rng.randbytes(57)).decode() for _ in range(num_lines)
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b\n", "é#", " \n", "<|>\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    text_at_threshold = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts += [
        *EDGE_CASE_TEXTS,
        text_at_threshold,
        text_at_threshold[:-3],
        generate_text(1, 200_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    actual_df = assess_quality(make_documents_df(spark, rows))
    assert_same_rows(
        actual_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text or "")) for doc_id, text in rows],
    )
    assert actual_df.filter("base_failed AND kept").isEmpty()


def test_bands_reject_noise_missed_by_counts_and_keep_prose_of_any_length(spark):
    log_text = "\n".join(
        f"worker-heartbeat-acknowledged-without-any-delay id={n}" for n in range(300)
    )
    reason_by_text = {
        **{
            generate_text(num_words, num_words): None
            for num_words in (10, 15, 30, 80, 300, 1000, 30_000)
        },
        log_text: "repetitive",
        generate_base64_noise(1, 60): "incompressible",
        generate_text(2, 2500) + "\n" + generate_base64_noise(2, 180): "odd_chunks",
        generate_text(3, 2500) + "\n" + generate_base64_noise(3, 20): None,
        "spam " * 50: "repeated_words",
        None: "too_short",
    }
    docs_df = make_documents_df(spark, list(enumerate(reason_by_text)))
    expected = [
        (doc_id, reason, reason is None)
        for doc_id, reason in enumerate(reason_by_text.values())
    ]
    assert_same_rows(
        assess_quality(docs_df).select("doc_id", "reason", "kept"), expected
    )
    valid_ids = [doc_id for doc_id, _, is_valid in expected if is_valid]
    assert_same_rows(
        drop_low_quality(docs_df), docs_df.filter(docs_df.doc_id.isin(valid_ids))
    )


def test_empty_corpus(spark):
    assert assess_quality(make_documents_df(spark, [])).collect() == []
