"""Authorize a role's SQL statement by inspecting its analyzed logical plan.

This protects a service that runs SQL on behalf of its users. It cannot restrict anyone with direct
access to the SparkSession or the files; ``plans.publish`` writes a separate copy for those users.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

# Leaf nodes whose rows are defined within the statement itself.
_ALLOWED_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}

# These expressions call Java methods via reflection, so they could open any file.
_REFLECTION_EXPRESSIONS = (
    "expressions.CallMethodViaReflection",
    "expressions.TryReflect",
)


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _iter_plan_relations(plan) -> Iterator[str]:
    """Yield the outermost view names in a plan and its subqueries, and the node name of any other source."""
    node_name = plan.nodeName()
    if node_name == "View":
        identifier = plan.desc().identifier()
        yield (
            identifier.table()
            if plan.isTempView()
            else f"{identifier.database().get()}.{identifier.table()}"
        )
        return
    children = _seq_to_list(plan.children())
    if not children and node_name not in _ALLOWED_LEAF_NODES:
        yield node_name
    for subplan in children + _seq_to_list(plan.subqueries()):
        yield from _iter_plan_relations(subplan)


def authorize_query(
    spark: SparkSession, query: str, can_read: Callable[[str], bool]
) -> DataFrame:
    """Return the query's DataFrame if ``can_read`` accepts the ``namespace.name`` of every view it reads.

    Raises ``PermissionError`` before any rows are read if the statement is not a query, references
    other views or tables, reads files by path, or calls Java methods.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    parser.parsePlan(query)
    try:
        parser.parseQuery(query)
    except ParseException:
        raise PermissionError("A role may only run queries.") from None

    df = spark.sql(query)
    plan = df._jdf.queryExecution().analyzed()
    if denied := sorted(
        {name for name in _iter_plan_relations(plan) if not can_read(name)}
    ):
        raise PermissionError(f"This role may not read {', '.join(denied)}.")
    plan_json = plan.toJSON()
    if any(expression in plan_json for expression in _REFLECTION_EXPRESSIONS):
        raise PermissionError("A role may not call Java methods.")
    return df
