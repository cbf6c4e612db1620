"""Cluster linked exact-duplicate groups into near-duplicate components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.operators.graph import connected_components
from flightloom.sources.scratch import materialize


def min_per_component(
    nodes: DataFrame, edges: DataFrame, id_col: str, value_col: str
) -> DataFrame:
    """Replace each node's ``value_col`` with the minimum over its connected component.

    ``nodes`` has one row per node, keyed by ``id_col``, and ``edges`` has the columns ``a`` and
    ``b``. Nodes without edges are excluded from the connected components computation.
    """
    components = connected_components(edges).toDF(id_col, "leader")
    minima = (
        nodes.join(components, id_col)
        .groupBy("leader")
        .agg(F.min(value_col).alias("least"))
    )
    node_minima = components.join(materialize(minima, "least"), "leader").drop("leader")
    joined = nodes.join(node_minima, id_col, "left")
    return joined.withColumn(value_col, F.coalesce("least", value_col)).select(
        *nodes.columns
    )
