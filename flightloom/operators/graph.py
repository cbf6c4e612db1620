"""Connected components and PageRank on edge tables.

Both algorithms are iterative and write intermediate results to the shared checkpoint directory. This
truncates lineage, limits recomputation after executor loss, and lets AQE split skewed partitions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.operators.frames import sum_columns, union_all
from flightloom.operators.skew import salted_join
from flightloom.sources.scratch import job_scratch, materialize

EDGES_PER_MERGE = 500_000
"""Limit on the edges a task buffers in memory when computing local components."""

STEPS_PER_CHECK = 5
"""Number of PageRank iterations to run before each checkpoint and convergence check."""


def component_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Map nodes 0 to ``size`` - 1 to the smallest node in their component, given edges ``(a, b)``."""
    root = np.arange(size)
    # Union-find: attach each edge's larger root to its smaller one, compress paths, and repeat.
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest random priority across its task-local components."""

    def find_representatives(frames):
        chunk = pd.concat(frames)
        endpoint_codes, nodes = pd.factorize(np.concatenate([chunk["a"], chunk["b"]]))
        priority = pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
        order = np.argsort(priority, kind="stable")
        a, b = np.argsort(order)[endpoint_codes].reshape(2, -1)
        roots = order[component_roots(a, b, len(nodes))]
        return pd.DataFrame(
            {
                "node": nodes[order],
                "priority": priority[roots] / 2**64,
                "leader": nodes[roots],
            }
        )

    def process_partition(batches):
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= EDGES_PER_MERGE:
                yield find_representatives(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield find_representatives(buffer)

    node_type = dict(edges.dtypes)["a"]
    candidates = edges.mapInPandas(
        process_partition, f"node {node_type}, priority double, leader {node_type}"
    )
    representative = F.min(F.struct("priority", "leader"))["leader"]
    return candidates.groupBy("node").agg(representative.alias("leader"))


def map_to_representatives(
    df: DataFrame, representatives: DataFrame, *columns: str
) -> DataFrame:
    """Replace nodes in ``columns`` with their materialized representatives, keeping unmapped nodes."""
    mapped = df
    for column in columns:
        mapped = mapped.join(representatives.toDF(column, "_leader"), column, "left")
        mapped = mapped.withColumn(column, F.coalesce("_leader", column)).select(
            *df.columns
        )
    return mapped


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its component's representative, ``leader``.

    Nodes are strings or integers. Self-loops and edges with a null endpoint are ignored. Uses
    randomised contraction, which shrinks the graph by a constant factor per iteration regardless of
    topology (Bögeholz, Brand and Todor, 2020). Iterates until no edges remain, so there is no limit
    on path length.
    """
    sorted_endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    with job_scratch(edges.sparkSession) as persist_result:
        levels = []
        while True:
            edges = materialize(
                edges.where("a != b").select(*sorted_endpoints).distinct(), "edges"
            )
            num_partitions = math.ceil(edges.count() / EDGES_PER_MERGE)
            if not num_partitions:
                break
            representatives = _local_representatives(
                edges.coalesce(num_partitions), seed=len(levels)
            )
            levels.append(materialize(representatives, "leaders"))
            edges = map_to_representatives(edges, levels[-1], "a", "b")

        labels = levels.pop() if levels else edges.toDF("node", "leader")
        for level in reversed(levels):
            labels = materialize(
                map_to_representatives(level, labels, "leader"), "labels"
            )
        return persist_result(labels)


def _page_rank_step(
    links: DataFrame, scores: DataFrame, teleports: DataFrame
) -> DataFrame:
    contributions = links.join(
        scores.select("node", "score").toDF("source", "score"), "source"
    ).select(
        F.col("target").alias("node"), (F.col("score") * F.col("chance")).alias("score")
    )
    return (
        union_all([teleports, contributions])
        .groupBy("node")
        .agg(*sum_columns("score", "before", "leak"))
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank ``score`` per ``node`` from ``(source, target, weight)`` edges.

    A score is the sum of incoming contributions plus a uniform share of the teleport and
    dangling-node mass. That share is only recomputed at convergence checks. It merely scales the
    fixed point, so normalising at each check is enough, and the iterations in between form one plan.
    """
    score = F.col("score")
    prev_score = F.col("before")
    teleport_prob = F.col("leak")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transition_prob = (damping * F.col("weight") / F.col("total")).alias("chance")
    with job_scratch(edges.sparkSession) as persist_result:
        links = salted_join(edges, out_weights, "source").select(
            "source", "target", transition_prob
        )
        links = materialize(links, "links")
        endpoints = links.select(
            F.stack(F.lit(2), "source", F.lit(1 - damping), "target", F.lit(1.0))
        )
        nodes = (
            endpoints.toDF("node", "leak")
            .groupBy("node")
            .agg(F.min(teleport_prob).alias("leak"))
        )
        nodes = materialize(nodes, "nodes")
        num_nodes, teleport_mass = nodes.agg(F.count("*"), F.avg(teleport_prob)).first()
        ranks = nodes.withColumn("score", F.lit(1 / max(num_nodes, 1)))

        max_iterations = (
            math.ceil(math.log(tolerance) / math.log(damping)) if num_nodes else 0
        )
        for _ in range(0, max_iterations, STEPS_PER_CHECK):
            teleport_score = F.lit(teleport_mass / num_nodes).alias("score")
            teleports = ranks.select(
                "node", teleport_score, score.alias("before"), teleport_prob
            )
            for _ in range(STEPS_PER_CHECK):
                ranks = _page_rank_step(links, ranks, teleports)
            ranks = materialize(ranks, "ranks")
            aggregates = (
                F.sum(score),
                F.sum(score * teleport_prob) / F.sum(score),
                F.sum(F.abs(score - prev_score)),
            )
            total_score, teleport_mass, l1_delta = ranks.agg(*aggregates).first()
            ranks = ranks.withColumn("score", score / total_score)
            if l1_delta <= tolerance:
                break
        return persist_result(ranks.select("node", "score"))
