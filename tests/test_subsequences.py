"""Test pattern mining against brute force, and check that condensing long routes preserves their patterns."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_matches_sql, assert_same_rows
from tickline.analytics.routes import mine_route_patterns
from tickline.operators.subsequences import (
    condense_routes,
    prune_route,
    mine_frequent_subsequences,
)
from tickline.queries.flow_sql import ROUTE_PATTERNS
from tickline.sources.tables import FEED, load


def enumerate_subsequences(route: list[int], max_length: int) -> set[tuple[int, ...]]:
    return {
        pattern
        for length in range(1, max_length + 1)
        for pattern in combinations(route, length)
    }


@pytest.mark.parametrize(
    "task_tokens", [0, 40, 10**6], ids=["passes only", "mixed", "tasks only"]
)
def test_weighted_patterns_match_brute_force(table, task_tokens):
    rng = random.Random(2)
    routes = [
        (rng.choices(range(3), k=rng.randrange(7)), rng.randrange(4), 5)
        for _ in range(40)
    ]
    support_a, support_b = Counter(), Counter()
    for route, weight_a, weight_b in routes:
        for pattern in enumerate_subsequences(route, len(route)):
            support_a[pattern] += weight_a
            support_b[pattern] += weight_b
    patterns_df = mine_frequent_subsequences(
        table("route array<int>, a bigint, b bigint", *routes),
        ["a", "b"],
        8,
        task_tokens,
    )
    assert_same_rows(
        patterns_df,
        [
            (list(pattern), total, support_b[pattern])
            for pattern, total in support_a.items()
            if total >= 8
        ],
    )


@given(st.lists(st.integers(0, 3), max_size=16), st.integers(0, 4))
def test_prune_route_preserves_patterns_up_to_max_length(route, max_length):
    assert enumerate_subsequences(
        prune_route(route, max_length), max_length
    ) == enumerate_subsequences(route, max_length)


def test_condense_routes_merges_chunks_and_preserves_patterns(table):
    route = [0, 1] * 30 + [2] + [1] * 30 + [3, 0]
    chunks = [
        (7, index, route[start : start + 4])
        for index, start in enumerate(range(0, len(route), 4))
    ]
    chunks_df = table("id bigint, piece bigint, route array<int>", *chunks)
    (condensed,) = condense_routes(chunks_df, 3, pieces_per_merge=3).collect()
    assert len(condensed.route) < 15
    assert enumerate_subsequences(condensed.route, 3) == enumerate_subsequences(
        route, 3
    )


def test_route_patterns_match_sql_when_routes_span_multiple_chunks(spark, odd_plant):
    assert_matches_sql(
        mine_route_patterns(load(spark, odd_plant, FEED), piece_tokens=3),
        ROUTE_PATTERNS,
        odd_plant,
    )
