"""Near-duplicate embedding detection using an inverted multi-index and exact cosine verification.

Each vector is a member of one cell and probes its nearest cells. A cell's probing vectors
(``visitor``) and members are compared in tiles of bounded size, which spreads a skewed cell across
many tasks. Each tile emits link counts and one edge per vector instead of every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.llm.batches import (
    make_key_boundary_finder,
    sizes_to_offsets,
    find_run_starts,
    rebatch_by_group,
)
from flightloom.llm.components import min_per_component
from flightloom.llm.multi_index import MultiIndex
from flightloom.llm.steps import stored_steps
from flightloom.operators.frames import sum_columns
from flightloom.operators.graph import component_roots
from flightloom.session import shuffle_partitions
from flightloom.sources.scratch import materialize

_UNINDEXED = -1


@dataclass(frozen=True)
class IndexSettings:
    """Settings for fitting and searching the index. Only ``target_recall`` affects the result."""

    target_recall: float = 0.999
    sample_rows: int = 50_000
    """Maximum number of vectors sampled to fit the codebooks."""
    cell_rows: int = 64
    """Target vectors per cell. Sizes the codebooks, up to about one codeword per ten samples."""
    tile_rows: int = 256
    """Approximate number of probing vectors, and of members, that a task compares at a time."""


def _is_valid_embedding() -> Column:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    has_keys = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return F.coalesce(
        has_keys & is_finite & F.exists(vector, lambda x: x != 0), F.lit(False)
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a float64 matrix of the vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, vectors.take(rows).flatten().to_numpy().astype(float).reshape(
            -1, dim
        )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    scaled = np.ldexp(vectors.astype(float), -exponents)
    return scaled, np.linalg.norm(scaled, axis=1, keepdims=True)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return np.divide(*_rescale_vectors(vectors))


def _cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    (a, a_norms), (b, b_norms) = _rescale_vectors(a), _rescale_vectors(b)
    return a @ b.T / (a_norms * b_norms.T)


def _fit_index(
    deduped: DataFrame, threshold: float, settings: IndexSettings
) -> MultiIndex:
    """Fit an index for the most common vector dimension, sampling independently of row order."""
    dim_counts = deduped.groupBy(F.size("embedding").alias("length")).count()
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return MultiIndex(np.zeros((1, 0)), np.zeros((1, 0)))
    dim, count = most_common
    in_sample = (
        F.pmod(F.xxhash64("embedding"), F.lit(math.ceil(count / settings.sample_rows)))
        == 0
    )
    sample_df = deduped.filter((F.size("embedding") == dim) & in_sample).limit(
        settings.sample_rows
    )
    vectors = (
        sample_df.select("node", "embedding").toArrow().sort_by("node")["embedding"]
    )
    ((_, sample),) = _group_by_dimension(vectors.combine_chunks())
    n_codewords = min(
        math.ceil(math.sqrt(count / settings.cell_rows)), len(sample) // 10 + 1
    )
    return MultiIndex.fit(
        _l2_normalise(sample), n_codewords, threshold, settings.target_recall
    )


def _probe_cells(df: DataFrame, index: MultiIndex) -> Column:
    """Return each vector's own cell, followed by the higher-numbered cells it probes.

    Probing only from lower to higher cell ids avoids comparing a pair twice. Vectors whose
    dimension does not match the index share a single cell, where they are compared exhaustively.
    """
    index_bc = df.sparkSession.sparkContext.broadcast(
        (index.first, index.second, index.margin)
    )

    @F.arrow_udf("array<long>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        index = MultiIndex(*index_bc.value)
        probes = [np.zeros((2, 0), np.int64)]
        for rows, matrix in _group_by_dimension(vectors):
            if matrix.shape[1] != index.dimension:
                probes.append((rows, np.full(len(rows), _UNINDEXED)))
                continue
            probe_rows, cells = index.nearest_cells(_l2_normalise(matrix))
            is_own_or_higher = cells >= cells[find_run_starts(probe_rows)][probe_rows]
            probes.append((rows[probe_rows[is_own_or_higher]], cells[is_own_or_higher]))
        rows, cells = np.concatenate(probes, axis=1)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(vectors))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, cells[np.argsort(rows, kind="stable")])

    return nearest_cells("embedding")


def _assign_tiles(indexed: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate vectors across tiles so that each (probe, member) pair of a cell is in one tile."""
    cell_keys = ["label", "length", "cell"]
    probes = indexed.select(
        "*",
        F.size("embedding").alias("length"),
        F.posexplode("cells").alias("step", "cell"),
    ).select(
        *cell_keys,
        "node",
        "copies",
        "embedding",
        (F.col("step") == 0).alias("resident"),
    )
    n_probes = F.count("*")
    n_members = F.count_if("resident")
    grids = probes.groupBy(*cell_keys).agg(
        F.ceil(n_probes / tile_rows).alias("rows"),
        F.ceil(n_members / tile_rows).alias("columns"),
        ((n_probes > 1) & (n_members > 0)).alias("has_pairs"),
    )
    grids = materialize(grids.filter("has_pairs").drop("has_pairs"), "grids")

    # Hash each probing vector to one row of the cell's tile grid, and each member also to a column.
    width = F.col("columns")
    row, column = (
        F.pmod(F.xxhash64("node"), F.col(axis)) for axis in ("rows", "columns")
    )
    row_seq = F.sequence(row * width, (row + 1) * width - 1)
    col_seq = F.sequence(column, F.col("rows") * width - 1, width)
    tile = F.explode(
        F.when(F.col("resident"), F.array_union(row_seq, col_seq)).otherwise(row_seq)
    )
    role_flags = {
        "visitor": F.expr("tile DIV columns") == row,
        "member": F.col("resident") & (F.col("tile") % width == column),
    }
    tiled = (
        probes.join(grids, cell_keys).withColumn("tile", tile).withColumns(role_flags)
    )
    return tiled.drop("rows", "columns")


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``links`` count and component ``root``."""

    def verify_tiles(batches):
        for batch, bounds in rebatch_by_group(
            batches, make_key_boundary_finder("label", "length", "cell", "tile")
        ):
            names = "node", "copies", "resident", "visitor", "member", "length"
            arrays = [batch[name].to_numpy(zero_copy_only=False) for name in names]
            values = batch["embedding"].flatten().to_numpy()
            offsets = sizes_to_offsets(arrays[-1])
            results = [np.zeros((3, 0), np.int64)]
            for start, end in zip(bounds, bounds[1:]):
                nodes, copies, in_own_cell, is_probe, is_member, _ = (
                    x[start:end] for x in arrays
                )
                vectors = values[offsets[start] : offsets[end]].reshape(end - start, -1)
                a, b = np.nonzero(
                    _cosine_similarities(vectors[is_probe], vectors[is_member])
                    >= threshold
                )
                a = np.flatnonzero(is_probe)[a]
                b = np.flatnonzero(is_member)[b]
                is_canonical_pair = (nodes[a] < nodes[b]) | ~in_own_cell[a] & (
                    nodes[a] != nodes[b]
                )
                if is_canonical_pair.any():
                    a = a[is_canonical_pair]
                    b = b[is_canonical_pair]
                    size = len(nodes)
                    links = np.bincount(a, copies[b], size) + np.bincount(
                        b, copies[a], size
                    )
                    roots = nodes[component_roots(a, b, size)]
                    results.append(
                        np.stack([nodes, links.astype(np.int64), roots])[:, links > 0]
                    )
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), ["node", "links", "root"]
            )

    tile_keys = ["label", "length", "cell", "tile"]
    shuffled = tiles.repartition(shuffle_partitions(tiles.sparkSession), *tile_keys)
    sorted_df = shuffled.sortWithinPartitions(*tile_keys).withColumn(
        "label", F.xxhash64("label")
    )
    return sorted_df.mapInArrow(verify_tiles, "node long, links long, root long")


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (its number of links to other rows), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that id is its own). There
    are no false positives, and recall is approximately ``settings.target_recall``. Exact duplicates
    are merged first and are always linked.

    A row has no links if its id or label is null, or its vector is null, empty, zero or has a null
    or non-finite element. Vectors of different dimensions are never linked. Repeated rows count as
    exact duplicates, and different vectors with the same id have their links combined. Other
    columns are ignored, and empty input produces empty output.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    valid = vectors.filter(_is_valid_embedding())
    dedup_keys = ["label", "embedding"]
    with stored_steps(vectors.sparkSession) as persist:
        dedup_aggs = F.min("vec_id").alias("node"), F.count("*").alias("copies")
        deduped = materialize(valid.groupBy(*dedup_keys).agg(*dedup_aggs), "classes")
        cells = _probe_cells(deduped, _fit_index(deduped, threshold, settings))
        indexed = materialize(deduped.withColumn("cells", cells), "cells")
        matches = materialize(
            _verify_candidates(_assign_tiles(indexed, settings.tile_rows), threshold),
            "links",
        )

        node_aggs = F.sum("links").alias("links"), F.col("node").alias("first")
        nodes = materialize(matches.groupBy("node").agg(*node_aggs), "linked")
        edges = matches.select("node", "root").toDF("a", "b")
        components = materialize(
            min_per_component(nodes, edges, "node", "first"), "components"
        )

        joined = valid.join(deduped, dedup_keys).join(components, "node", "left")
        result = joined.select(
            "vec_id",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("first", "node").alias("component_id"),
        ).union(
            vectors.filter(~_is_valid_embedding()).select("vec_id", F.lit(0), "vec_id")
        )
        return persist(
            result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        )


def measure_recall(
    vectors: DataFrame, groups: DataFrame, threshold: float = 0.98, every: int = 50
) -> float | None:
    """Return the fraction of true links found in ``groups`` for ids divisible by ``every``.

    The ground truth is a blockwise brute-force comparison of these query rows with all rows of the
    same label. Returns ``None`` if the queries have no true links.
    """
    block_rows, group_keys = 2048, ["label", "length"]
    valid = vectors.filter(_is_valid_embedding()).select("vec_id", "label", "embedding")
    valid = valid.withColumn("length", F.size("embedding"))
    is_query = F.col("vec_id") % every == 0
    n_rows, n_queries = valid.agg(F.count("*"), F.count_if(is_query)).first()
    n_blocks = {"across": n_queries // block_rows + 1, "down": n_rows // block_rows + 1}

    def to_blocks(df: DataFrame, hash_axis: str, replica_axis: str):
        bucketed = df.withColumn(
            hash_axis, F.pmod(F.hash("vec_id"), F.lit(n_blocks[hash_axis]))
        )
        replica_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks[replica_axis] - 1)))
        return bucketed.withColumn(replica_axis, replica_ids).groupBy(
            *group_keys, *n_blocks
        )

    def count_links(queries: pa.Table, corpus: pa.Table) -> pa.Table:
        sides = (
            _group_by_dimension(side["embedding"].combine_chunks())
            for side in (queries, corpus)
        )
        links = [
            (_cosine_similarities(a, b) >= threshold).sum()
            for (_, a), (_, b) in zip(*sides)
        ]
        return pa.table({"links": pa.array(links, pa.int64())})

    query_blocks = to_blocks(
        valid.filter(is_query).toDF(*valid.columns), "across", "down"
    )
    counts = query_blocks.cogroup(to_blocks(valid, "down", "across")).applyInArrow(
        count_links, "links long"
    )
    n_true = counts.agg(*sum_columns("links")).first()[0] - n_queries
    return (
        groups.filter(is_query).agg(*sum_columns("n_links")).first()[0] / n_true
        if n_true
        else None
    )
