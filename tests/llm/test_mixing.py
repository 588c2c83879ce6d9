import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, words
from tests.support import assert_same_rows, get_executed_plan, rows_of
from tickline.llm.mixing import Mixer, assign_cyclic_weights, compute_source_targets

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_redistributes_excess_from_capped_sources(table):
    word_counts = {"a": 10, "b": 100, "c": 590, None: 250, "d": 0, "e": 50}
    sizes_df = table("source string, source_size long", *word_counts.items())
    weights_df = table(
        WEIGHTS_SCHEMA, ("a", 3), ("b", 2), ("c", 1), (None, 3), ("d", 1), ("absent", 9)
    )
    targets = dict(
        compute_source_targets(sizes_df, weights_df, 1.0, 3)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        {"a": 30, "b": 300, "c": 167.5, None: 502.5, "d": 0, "e": 0}
    )
    assert (
        compute_source_targets(sizes_df, weights_df, 9.0, 3)
        .agg(F.sum("target"))
        .first()[0]
        == 3 * 950
    )


def test_weights_cycle_by_code_point_with_null_last(table):
    sources_df = table(
        "source string", ("b",), (None,), ("a10",), ("a2",), ("B",), ("b",)
    )
    assert dict(assign_cyclic_weights(sources_df, (1, 2, 3)).collect()) == {
        "B": 1,
        "a10": 2,
        "a2": 3,
        "b": 1,
        None: 2,
    }


def test_weights_and_targets_for_many_sources_avoid_single_partition(table):
    rng = random.Random(1)
    names = [
        *sorted(
            {
                "".join(rng.choices("aB9'\"\\é\uffee😀", k=rng.randint(0, 6)))
                for _ in range(4_000)
            }
        ),
        None,
    ]
    sizes = {name: int(rng.lognormvariate(5, 2.5)) for name in names}
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets, uncapped = {}, names
    while True:
        target_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        if not (
            capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if weights[name] * target_per_weight > 3 * sizes[name]
            }
        ):
            break
        targets, uncapped = targets | capped, [
            name for name in uncapped if name not in capped
        ]
    targets |= {name: weights[name] * target_per_weight for name in uncapped}

    sizes_df = table("source string, source_size long", *sizes.items())
    weights_df = assign_cyclic_weights(sizes_df, (1, 2, 3))
    targets_df = compute_source_targets(sizes_df, weights_df, 1.0, 3).select(
        "source", "target"
    )
    assert dict(weights_df.collect()) == weights and dict(
        targets_df.collect()
    ) == pytest.approx(targets, rel=1e-12)
    assert "_slice" in get_executed_plan(
        weights_df
    ) and "Exchange" not in get_executed_plan(targets_df)


def test_mix_approximates_targets_regardless_of_partitioning(cluttered):
    rng = random.Random(0)
    sources = ["hot"] * 400 + ["b"] * 150 + [None] * 120 + ["tiny"] * 5
    rows = [
        (n, "w " * int(rng.lognormvariate(4, 1.2)), source)
        for n, source in enumerate(sources)
    ]
    docs = cluttered(DOCS_SCHEMA, *rows, (-1, "w " * 20_000, "b"))
    allocated = Mixer().allocate(docs, assign_cyclic_weights(docs, (1, 2, 3))).collect()
    sampled_words = Counter()
    for row in allocated:
        assert (
            int(row.expected_copies)
            <= row.copies
            <= min(int(row.expected_copies) + 1, 3)
        )
        sampled_words[row.source] += row.copies * row["size"]
    assert sampled_words == pytest.approx(
        {row.source: row.target for row in allocated}, rel=0.02
    )

    mixed_df = Mixer().mix(docs.repartition(7), assign_cyclic_weights(docs, (1, 2, 3)))
    copies_by_id = {row.doc_id: row.copies for row in allocated}
    assert_same_rows(
        mixed_df, [row for row in rows_of(docs) for _ in range(copies_by_id[row[0]])]
    )


def test_sample_has_fixed_size_and_selects_lowest_odds_ratios(table):
    docs = table(DOCS_SCHEMA, *((n, "same words", "s") for n in range(6_000)))
    mixer = Mixer(
        share=0.75, priority=F.when(F.col("doc_id") % 2 == 0, 5).otherwise(1), seed=4
    )
    uniform = (
        (F.shiftrightunsigned(F.xxhash64(F.lit(4), "doc_id", "text"), 12) + 0.5)
        / 2.0**52
    ).alias("u")
    rows = (
        mixer.allocate(docs, table(WEIGHTS_SCHEMA, ("s", 1)))
        .join(docs.select("doc_id", uniform), "doc_id")
        .collect()
    )
    assert {row.expected_copies for row in rows} == {1.25, 0.25} and sum(
        row.copies for row in rows
    ) == 4_500

    mixer = Mixer(share=0.4, priority=F.col("doc_id") % 3 + 1, seed=4)
    rows = (
        mixer.allocate(docs, table(WEIGHTS_SCHEMA, ("s", 1)))
        .join(docs.select("doc_id", uniform), "doc_id")
        .collect()
    )
    rows.sort(
        key=lambda row: row.u
        / (1 - row.u)
        / (row.expected_copies / (1 - row.expected_copies))
    )
    assert [row.copies for row in rows] == [1] * 2_400 + [0] * 3_600
    sampling_rates = [
        sum(row.copies for row in rows if row.doc_id % 3 == group) / 2_000
        for group in range(3)
    ]
    assert sampling_rates == pytest.approx([0.2, 0.4, 0.6], abs=0.03)


def test_allocation_covers_edge_case_rows_and_treats_duplicates_equally(cluttered):
    rows = [
        (doc_id, text, "blank" if not words(text) else None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = cluttered(DOCS_SCHEMA, *rows)
    allocated = (
        Mixer(priority=F.lit(None))
        .allocate(docs, assign_cyclic_weights(docs, (1,)))
        .collect()
    )
    assert_same_rows(
        [(row.doc_id, row["size"]) for row in allocated],
        [(n, len(words(text))) for n, text, _ in rows],
    )
    assert all(
        row.copies == (row["size"] > 0) and row.target == row.source_size
        for row in allocated
    )


def test_handles_empty_input(cluttered):
    assert (
        Mixer()
        .allocate(
            cluttered(DOCS_SCHEMA), assign_cyclic_weights(cluttered(DOCS_SCHEMA), (1,))
        )
        .isEmpty()
    )
