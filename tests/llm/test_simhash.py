import random
import re
import string

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_ROWS, read_test_rows, prose, words
from tests.support import assert_same_rows, get_executed_plan, rows_of
from tickline.llm.simhash import (
    SKEW_FACTOR,
    HalfBall,
    drop_near_duplicates,
    build_hamming_edges,
    group_near_duplicates,
    bucket_variants,
)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text: str | None) -> int:
    tokens = words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = (
        [" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
        )
    )


def components(nodes, edges) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                component_by_node[a] | component_by_node[b],
                component_by_node[a] | component_by_node[b],
            )
    return component_by_node


def brute_force_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("distance", "per_bucket"),
    [(0, 50), (1, 500), (3, 1 << 20), (4, 3_000), (4, 1 << 20)],
)
def test_connected_components_match_brute_force(table, distance, per_bucket):
    rng = random.Random(distance)
    fingerprints = [0, -1, -(2**63)]
    for _ in range(300):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 2))
        )
        fingerprints.append(to_signed_int64(rng.choice(fingerprints) ^ flip_mask))
    edges = build_hamming_edges(
        table("fingerprint long", *zip(fingerprints)), distance, per_bucket
    ).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


def test_dense_cluster_avoids_quadratic_edge_count(table):
    fingerprints = {
        to_signed_int64(1 << a | 1 << b) for a in range(64) for b in range(64)
    }
    assert build_hamming_edges(
        table("fingerprint long", *zip(fingerprints)), 4
    ).count() < 10 * len(fingerprints)


def test_splits_skewed_buckets_preserving_variants_and_components(table):
    n_fingerprints = 400
    per_bucket = 4_000
    rng = random.Random(0)
    ball = HalfBall.plan(4, n_fingerprints, per_bucket)
    # Bits a multiple of the width apart cancel in the bucket id, so these fingerprints map to only two base buckets.
    candidates = [
        sum(
            (n >> bit & 1) << position
            for bit, position in enumerate(range(0, 64, ball.width))
        )
        for n in range(256)
    ]
    fingerprints = [to_signed_int64(bits) for bits in rng.sample(candidates, 60)] + [
        to_signed_int64(~bits) for bits in rng.sample(candidates, 60)
    ]
    fingerprints_df = table("fingerprint long", *zip(fingerprints))

    def count_variants_by_bucket(limit: int) -> np.ndarray:
        bundles = bucket_variants(fingerprints_df, ball, limit).toArrow()
        return np.bincount(
            bundles["bucket"].to_numpy(), ball.sizes[bundles["bundle"].to_numpy()]
        )

    unsplit_counts = count_variants_by_bucket(1 << 30)
    split_counts = count_variants_by_bucket(per_bucket)
    assert unsplit_counts.sum() == split_counts.sum() == 2_081 * len(fingerprints)
    assert split_counts.max() <= SKEW_FACTOR * per_bucket < unsplit_counts.max()
    edges = build_hamming_edges(
        fingerprints_df, 4, per_bucket * len(fingerprints) // n_fingerprints
    ).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, brute_force_near_pairs(fingerprints, 4)
    )


def test_near_duplicate_groups_match_brute_force(docs):
    near_duplicates = [
        (1000 + n, f"{prose(5, 3_000)} {prose(n, 3 * n)}") for n in range(30)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        *read_test_rows("documents", "doc_id", "text"),
    ]
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {bits for _, bits in doc_fingerprints}
    groups = components(
        distinct_fingerprints, brute_force_near_pairs(distinct_fingerprints, 4)
    )
    assert max(map(len, groups.values())) > 5
    expected = [
        (
            doc_id,
            bits,
            min(
                (
                    id_
                    for id_, other in doc_fingerprints
                    if id_ is not None and other in groups[bits]
                ),
                default=None,
            ),
        )
        for doc_id, bits in doc_fingerprints
    ]
    assert_same_rows(group_near_duplicates(docs(*rows)), expected)


def test_deduplication_keeps_one_full_row_per_group_and_shuffles_text_once(
    docs, spark_conf
):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    long_text = prose(2, 5_000)
    expected_rows = [
        (1, long_text),
        (3, None),
        (5, "alone"),
        (5, "same id but another text"),
        (None, "no id"),
    ]
    duplicates = [
        (2, f"{long_text.upper()} more"),
        (1, long_text),
        (None, long_text),
        (4, " "),
        (None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(docs(*duplicates, *expected_rows))
    assert rows_of(deduplicated_df) == rows_of(docs(*expected_rows))
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(\S*identity",
                get_executed_plan(deduplicated_df),
            )
        )
        == 2
    ), "texts and keepers"


def test_handles_empty_input(docs):
    assert group_near_duplicates(docs()).isEmpty()
