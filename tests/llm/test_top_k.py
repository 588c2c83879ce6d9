import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows
from tickline.llm.ball_tree import SENTINEL_ID, SENTINEL_SCORE, BallTree, TopKCandidates
from tickline.llm.top_k import quantize, top_k_inner_products

VECTORS_SCHEMA = "id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        ]
        for rank, (neg_score, id_) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, id_, -neg_score


def search(tree, ids, queries, k, min_score=SENTINEL_SCORE):
    top_k = TopKCandidates(
        k, np.full(len(ids), min_score), np.full(len(ids), SENTINEL_ID)
    )
    tree.search(ids, queries, top_k)
    return top_k


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=5, max_size=40
    )
)
def test_ball_tree_matches_brute_force_with_many_ties(vectors):
    ids = np.arange(len(vectors))
    rows = list(enumerate(vectors))
    actual = search(
        BallTree(ids, np.array(vectors), leaf_size=2), ids, np.array(vectors), 4
    )
    assert actual.ids.ravel().tolist() == [
        id_ for _, _, id_, _ in brute_force_top_k(rows, rows, 4)
    ]


def test_bounds_score_thresholds_and_id_tiebreaks_prune_most_candidates():
    rng = np.random.default_rng(0)
    ids = np.arange(4000)
    clustered = rng.integers(-500, 500, (40, 16))[ids % 40] + rng.integers(
        -5, 5, (4000, 16)
    )
    trees = [
        BallTree(ids, vectors, 32)
        for vectors in (clustered, clustered, np.ones((4000, 16), np.int64))
    ]
    for tree, min_score in zip(
        trees, (SENTINEL_SCORE, 10**9, SENTINEL_SCORE), strict=True
    ):
        search(tree, ids[:50], tree.vectors[:50], 5, min_score)
    baseline_fraction, threshold_fraction, duplicates_fraction = (
        tree.scored / (50 * 4000) for tree in trees
    )
    assert threshold_fraction < baseline_fraction < 0.5 and duplicates_fraction < 0.05


@pytest.mark.parametrize(("k", "shard_rows"), [(5, 12), (20, 1000)])
def test_top_k_is_exact_across_shards_blocks_and_rounds(cluttered, k, shard_rows):
    vectors = np.random.default_rng(1).integers(-4, 5, (240, 5))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -20))
    result_df = top_k_inner_products(
        cluttered(VECTORS_SCHEMA, *rows[::5]),
        cluttered(VECTORS_SCHEMA, *rows),
        k,
        shard_rows,
        16,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::5], rows, k))


def test_edge_case_vectors_and_fewer_candidates_than_k(cluttered):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [0, 0, 0]),
        (5, [2**31 + 1, -1]),
        (6, [2**31 - 1, 3]),
    ]
    df = cluttered(
        VECTORS_SCHEMA,
        *valid_rows,
        (1, [1, 2]),
        (2, [9]),
        (7, None),
        (8, [1, None]),
        (None, [5, 5])
    )
    assert_same_rows(
        top_k_inner_products(df, df, 20), brute_force_top_k(valid_rows, valid_rows, 20)
    )


def test_empty_tables(cluttered):
    empty_df = cluttered(VECTORS_SCHEMA)
    df = cluttered(VECTORS_SCHEMA, (1, [1]))
    assert (
        top_k_inner_products(empty_df, df, 3).isEmpty()
        and top_k_inner_products(df, empty_df, 3).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(table):
    vectors = ([0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf])
    actual = (
        table("v array<float>", *((v,) for v in vectors))
        .select(quantize("v"))
        .collect()
    )
    assert [v for (v,) in actual] == [[32, -1], [], None, None, None, None]
