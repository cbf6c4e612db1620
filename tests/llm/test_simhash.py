"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from flightloom.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_connected_components,
    generate_text,
)
from tests.support import assert_same_rows, create_df


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_connected_components_of_near_duplicate_pairs(spark):
    words = generate_text(1, 900).split()
    overlapping_texts = [" ".join(words[n : n + 800]) for n in range(0, 100, 2)]
    texts = [*EDGE_CASE_TEXTS, *overlapping_texts, "TWO\nwords", "Two words"]
    texts += [generate_text(2, 40_000), *[generate_text(3, 9)] * 40]
    rows = [*enumerate(texts), (4, texts[4])]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_connected_components(list(fingerprints), edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[component_ids[doc_id]]) > 2
        for doc_id in fingerprints
    )

    docs_df = make_documents_df(spark, rows)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id, _ in rows
    ]
    assert_same_rows(group_near_duplicates(docs_df), expected)
    representatives_df = docs_df.filter(
        docs_df.doc_id.isin(set(component_ids.values()))
    ).distinct()
    assert_same_rows(drop_near_duplicates(docs_df), representatives_df)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 1), (1, 2), (2, 40), (3, 120)]
)
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(400)
    )
    fingerprints = sorted({(base_fingerprint ^ mask) - 2**63 for mask in flip_masks})
    df = create_df(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert_same_rows(
        find_near_duplicate_pairs(df, max_distance, max_bucket).distinct(), expected
    )


def test_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    docs_df = make_documents_df(spark, [(None, a), (7, a), (7, b), (None, c)])
    groups_df = group_near_duplicates(docs_df).select("doc_id", "component_id")
    assert_same_rows(groups_df, [(None, 7), (7, 7), (7, 7), (None, None)])
    deduplicated_df = drop_near_duplicates(docs_df).select("doc_id", "text")
    assert_same_rows(deduplicated_df, [(7, a), (7, b), (None, c)])


def test_empty_corpus(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []
