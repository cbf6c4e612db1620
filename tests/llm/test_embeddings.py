"""Test the multi-index and embedding similarity groups against brute-force search."""

import numpy as np
import pytest

from flightloom.llm.embeddings import (
    IndexSettings,
    group_similar_embeddings,
    measure_recall,
)
from flightloom.llm.multi_index import MultiIndex
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, create_df

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def table(spark, vectors, labels):
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return with_conflicting_columns(create_df(spark, SCHEMA, rows).repartition(3))


def brute_force_links(vectors, labels):
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return adjacency


def generate_clusters(sizes, spread):
    rng = np.random.default_rng(1)
    centroids = np.repeat(
        l2_normalize(rng.normal(size=(len(sizes), 32))), sizes, axis=0
    )
    vectors = centroids + rng.normal(scale=spread, size=centroids.shape)
    scales = rng.uniform(0.1, 9, (len(vectors), 1))
    return (vectors * scales).astype(np.float32), rng.integers(2, size=len(vectors))


def test_nearest_cells_returns_cells_within_margin_sorted_by_distance():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(size=(5, 3)), rng.normal(size=(7, 4)), margin=6.0)
    vectors = rng.normal(size=(50, 7))
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    rows, cells = index.nearest_cells(vectors)
    for row, vector in enumerate(vectors):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        expected = [
            cell
            for cell in distances.argsort()
            if distances[cell] <= distances.min() + 6
        ]
        assert cells[rows == row].tolist() == expected


def test_dense_cluster_spanning_tiles_has_exact_link_counts_and_components(spark):
    vectors, labels = generate_clusters([300, 40, *[3] * 60, *[1] * 300], spread=0.008)
    vectors[:80] = vectors[0]
    adjacency = brute_force_links(vectors, labels)
    component_ids = reference_connected_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]
    settings = IndexSettings(cell_rows=8, tile_rows=16, sample_rows=400)
    assert_same_rows(
        group_similar_embeddings(table(spark, vectors, labels), 0.98, settings),
        expected,
    )


@pytest.mark.parametrize("target", [0.9, 0.999])
def test_links_near_threshold_meet_target_recall_without_false_positives(spark, target):
    vectors, labels = generate_clusters([6] * 400, spread=0.025)
    expected = brute_force_links(vectors, labels).sum(axis=1)
    embeddings_df = table(spark, vectors, labels)
    groups = group_similar_embeddings(
        embeddings_df, 0.98, IndexSettings(target, cell_rows=8)
    )
    actual = np.array([row.n_links for row in sorted(groups.collect())])
    assert (actual <= expected).all() and actual.sum() >= (
        target - 0.01
    ) * expected.sum() > 2000
    assert (
        measure_recall(embeddings_df, groups, every=5)
        == actual[::5].sum() / expected[::5].sum()
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 2.0],
        [np.nan, 1, 2],
        [-np.inf, 1, 2],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1, 2, 3], None),
        (21, [1, 2, 3], None),
        (None, [1, 2, 3], 1),
        (22, [1, 2, 3], 2),
    ]
    rows += [(23, [-1, -2, -3], 1), (24, [1, 2, 3, 0], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1, 2, 3], 1), (30, [1, 2, 3], 1), (31, [1e-40, 2e-40, 3e-40], 1)]
    rows += [(32, [1e38, 2e38, 3e38], 1), (40, [5], 1), (41, [7], 1)]
    expected += [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    # The cosine similarity of this pair is exactly 49 / 50.
    rows += [(50, [1, 0, 0, 0], 3), (51, [49, 7, 7, 1], 3)]
    expected += [(50, 1, 50, True), (51, 1, 50, False)]
    assert_same_rows(group_similar_embeddings(create_df(spark, SCHEMA, rows)), expected)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0]], [[1.0, 2.0]]])
def test_empty_or_single_vector_input_has_no_links(spark, vectors):
    embeddings_df = create_df(spark, SCHEMA, [(1, vector, 1) for vector in vectors])
    assert_same_rows(
        group_similar_embeddings(embeddings_df), [(1, 0, 1, True)] * len(vectors)
    )
