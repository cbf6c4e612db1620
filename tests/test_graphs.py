"""Compare connected components and PageRank with brute-force reference implementations."""

import random
from datetime import timedelta

import numpy as np
import pytest

from flightloom.feeds import CREW, EVENTS, FLIGHTS
from flightloom.operators import graph
from flightloom.queries.definitions import get_definition_sql
from flightloom.queries.insights import airport_disruption_rank, knock_on_delay_clusters
from flightloom.session import session_settings
from tests.support import (
    assert_matches_definition,
    parse_ts,
    create_df,
    run_sql,
    write_data_dir,
)


def test_connected_components_with_small_edge_batches(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_MERGE", 20)
    chain, star, pair = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in (("c", 300), ("é", 60), ("p", 2))
    )
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        ("x", "x"),
    ]
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    with session_settings(spark, settings):
        labels = graph.connected_components(
            create_df(spark, "a string, b string", edges * 2)
        ).collect()
    components = {}
    for node, component_id in labels:
        components.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, pair))
    )


@pytest.mark.parametrize(
    ("seed", "aircraft", "slots"), [(1, 1, 2500), (2, 12, 300), (3, 60, 40)]
)
def test_knock_on_delay_clusters_match_all_pairs_reference(
    spark, tmp_path, seed, aircraft, slots
):
    rng = random.Random(seed)
    tables = {FLIGHTS.table: [], EVENTS.table: [], CREW.table: []}
    for i in range(250):
        flight = {"flight_id": f"FL{i}"}
        start = parse_ts("2024-03-09") + timedelta(minutes=30 * rng.randrange(slots))
        end = start + timedelta(minutes=30 * rng.randrange(1, 20))
        tables[FLIGHTS.table].append(
            flight
            | {"aircraft_id": f"X{rng.randrange(aircraft)}"}
            | {"scheduled_departure_ts": start, "scheduled_arrival_ts": end}
        )
        tables[EVENTS.table].append(
            flight
            | {"event_id": "E", "status_code": "LATE", "tags": ["t"]}
            | {"delay_minutes": rng.choice([15, 16, 16, 90])}
        )
        tables[CREW.table].append(
            flight
            | {
                "assignment_id": "A",
                "crew_role": "R",
                "duty_start_ts": start,
                "duty_end_ts": end,
            }
            | {"crew_id": rng.choice([None, f"X{rng.randrange(40)}"])}
        )
    data_dir = write_data_dir(tmp_path, tables)
    clusters_df = knock_on_delay_clusters(spark, data_dir)
    assert_matches_definition(clusters_df, data_dir, "knock_on_delay_clusters")
    assert clusters_df.select("cluster_size").distinct().count() > 2


def compute_exact_page_rank(edges):
    """Compute exact PageRank scores by solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def test_page_rank_with_self_loops_dangling_and_unreachable_nodes(spark):
    edges = [("a", "a", 3), ("a", "b", 3), ("b", "a", 1), ("b", "b", 1)]
    edges += [("b", "", 1), ("d", "a", 9)]
    edges_df = create_df(spark, "source string, target string, weight bigint", edges)
    ranks_df = graph.page_rank(edges_df, tolerance=1e-8)
    assert dict(ranks_df.collect()) == pytest.approx(
        compute_exact_page_rank(edges), abs=1e-7
    )


def test_page_rank_with_mostly_dangling_nodes(spark):
    edges = [("hub", f"leaf{n}", n + 1) for n in range(50)]
    ranks_df = graph.page_rank(
        create_df(spark, "source string, target string, weight bigint", edges)
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        compute_exact_page_rank(edges), abs=1e-11
    )


def test_airport_rank(spark, messy_dir):
    edges = run_sql(
        messy_dir,
        f"""SELECT origin_airport, destination_airport, count(DISTINCT raw_flight_id)
            FROM ({get_definition_sql("disruptions")})
            WHERE delay_minutes > 15 AND origin_airport || destination_airport IS NOT NULL
            GROUP BY ALL""",
    ).fetchall()
    ranks = airport_disruption_rank(spark, messy_dir).collect()
    scores = {row.airport_code: row.score for row in ranks}
    assert scores == pytest.approx(compute_exact_page_rank(edges), abs=1e-11)
    for airport, arrivals, _ in ranks:
        assert arrivals == sum(
            weight for _, target, weight in edges if target == airport
        )


def test_airport_rank_without_delays_is_empty(spark, tmp_path):
    assert airport_disruption_rank(spark, write_data_dir(tmp_path, {})).collect() == []
