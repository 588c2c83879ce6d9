"""Tests comparing connected components, shortest paths and expected remaining travel with brute-force results."""

import random
from collections import defaultdict
from itertools import pairwise
from statistics import mean

from tests.support import assert_same_rows, run_sql
from tickline.analytics import network
from tickline.operators.components import connected_components
from tickline.queries.shared_sql import MOVES
from tickline.sources.tables import FEED, load


def test_connected_components_on_chain_star_and_random_graphs(table):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((999, node) for node in range(300, 400)),
        (7, 7),
        (2000, 2000),
        (-1, -2),
        (-2, -1),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    expected = [
        (node, component_id)
        for node, component_id in labels.items()
        if node != component_id
    ]
    assert_same_rows(
        connected_components(table("a bigint, b bigint", *edges)), expected
    )


def test_shortest_paths_match_brute_force(spark, odd_plant):
    _, edges = run_sql(
        f"WITH {MOVES} SELECT from_token, to_token, avg(minutes) FROM moves GROUP BY ALL",
        odd_plant,
    )
    path_costs = defaultdict(list)

    def enumerate_paths(path: list[int], minutes: float) -> None:
        for source, target, cost in edges:
            if source == path[-1] and target not in path:
                path_costs[path[0], target].append((len(path), minutes + cost))
                enumerate_paths([*path, target], minutes + cost)

    for start in {source for source, _, _ in edges}:
        enumerate_paths([start], 0.0)
    expected = [
        (*endpoints, *map(min, zip(*costs, strict=True)))
        for endpoints, costs in path_costs.items()
    ]
    actual_df = network.compute_shortest_paths(
        network.build_station_edges(load(spark, odd_plant, FEED))
    )
    assert_same_rows(actual_df, expected)


def test_shortest_paths_handle_directed_and_zero_weight_edges(table):
    edges = [
        (None, 0, 1, None),
        (None, 50, 1, None),
        (0, 9, 1, 5.0),
        *((n, n + 1, 2, 0.0) for n in range(9)),
    ]
    schema = "from_token int, to_token int, moves bigint, minutes double"
    paths_df = network.compute_shortest_paths(table(schema, *edges))
    assert_same_rows(
        paths_df,
        [(a, b, 1 if b - a == 9 else b - a, 0.0) for b in range(10) for a in range(b)],
    )


def test_remaining_travel_matches_fixed_point_iteration(spark, odd_plant):
    sql = f"""WITH {MOVES} SELECT from_token, to_token, minutes FROM moves
                    UNION ALL SELECT arg_max(token, rank), NULL, 0 FROM ranked GROUP BY id"""
    outgoing_edges = defaultdict(list)
    for source, target, minutes in run_sql(sql, odd_plant)[1]:
        outgoing_edges[source].append((target, minutes))
    moves, minutes = defaultdict(float), defaultdict(float)
    for _ in range(300):
        for token, edges in outgoing_edges.items():
            moves[token] = sum(
                1 + moves[target] for target, _ in edges if target is not None
            ) / len(edges)
            minutes[token] = sum(
                cost + minutes[target] for target, cost in edges
            ) / len(edges)
    expected = [
        (
            token,
            len(edges),
            mean(float(target is None) for target, _ in edges),
            moves[token],
            minutes[token],
        )
        for token, edges in outgoing_edges.items()
    ]
    actual_df = network.estimate_remaining_travel(
        network.build_station_edges(load(spark, odd_plant, FEED))
    )
    assert_same_rows(actual_df, expected)
