from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, reference_token_ids
from tests.support import assert_same_rows, get_executed_plan
from tickline.llm.packing import (
    Limits,
    Packer,
    Segment,
    build_chat_examples,
    fill_sequences,
    unpack_segments,
)

EXAMPLES_SCHEMA = "example_id long, ids array<int>, loss_mask array<boolean>"


def make_segments(*demands: tuple[int, int]) -> list[Segment]:
    return [
        Segment(n, 0, size, np.zeros(size), np.arange(size) < n_loss_tokens)
        for n, (size, n_loss_tokens) in enumerate(demands)
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 20), st.integers(0, 8)), max_size=40),
    st.integers(1, 50),
)
def test_packs_each_segment_once_within_limits(demands, pool_size):
    limits = Limits(20, 3, 8)
    sequences = list(fill_sequences(make_segments(*demands), limits, pool_size))
    assert sorted(
        segment.example_id for sequence in sequences for segment in sequence
    ) == list(range(len(demands)))
    assert all(
        (np.sum([segment.demand for segment in sequence], axis=0) <= limits).all()
        for sequence in sequences
    )


def test_pairs_segments_with_complementary_demands():
    # Largest-first packing would pair up the long prompts and then need one sequence per long answer, 15 in total.
    long_prompts = [(50, 5)] * 10
    long_answers = [(45, 40)] * 10
    assert (
        len(
            list(
                fill_sequences(
                    make_segments(*long_prompts, *long_answers), Limits(100, 8, 45), 64
                )
            )
        )
        == 10
    )


def test_splitting_and_packing_preserves_ids_and_masks(table):
    rng = np.random.default_rng(0)
    limits = Limits(32, 4, 12)
    sizes = [*rng.integers(1, 12, 150), 32, 33, 500]
    rows = [
        (n, rng.integers(1, 99, size).tolist(), (rng.random(size) < 0.4).tolist())
        for n, size in enumerate(sizes)
    ]
    segments_by_example = defaultdict(list)
    sequences = (
        Packer(limits, pad_id=-1, pool_size=16)
        .pack(table(EXAMPLES_SCHEMA, *rows))
        .collect()
    )
    for row in sequences:
        mask = [
            any(0 <= i - offset < length for offset, length in row.loss_spans)
            for i in range(32)
        ]
        assert sum(mask) == row.n_loss_tokens <= 12 and len(row.segments) <= 4
        assert row.input_ids[row.n_tokens :] == [-1] * (32 - row.n_tokens)
        assert [*(s.offset for s in row.segments), row.n_tokens] == [
            0,
            *accumulate(s.length for s in row.segments),
        ]
        for s in row.segments:
            span = slice(s.offset, s.offset + s.length)
            segments_by_example[s.example_id].append(
                (s.start, row.input_ids[span], mask[span])
            )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for n, ids, mask in rows:
        _, id_parts, mask_parts = zip(*sorted(segments_by_example[n]), strict=True)
        assert (sum(id_parts, []), sum(mask_parts, [])) == (ids, mask)
        assert (len(id_parts) > 1) == (len(ids) > 32 or sum(mask) > 12)


def test_packs_edge_case_documents_losslessly_without_shuffle(docs):
    packed_df = Packer().pack_documents(docs(*EDGE_CASE_ROWS), end_id=1)
    encoded = [
        (doc_id, [*ids, 1])
        for (doc_id, _), ids in zip(
            EDGE_CASE_ROWS, reference_token_ids([text for _, text in EDGE_CASE_ROWS])
        )
    ]
    expected = [
        (id_, start, len(ids), ids[start : start + 2048])
        for id_, ids in encoded
        for start in range(0, len(ids), 2048)
    ]
    assert_same_rows(
        unpack_segments(packed_df).select(
            "example_id", "start", "example_tokens", "ids"
        ),
        expected,
    )
    assert "Exchange" not in get_executed_plan(packed_df.select("sequence_id"))


def test_packs_edge_case_examples_without_power_of_two_padding(table):
    rows = [
        (1, None, None),
        (2, [], []),
        (3, [5, None, 6], [False]),
        (None, [7, 8], [None, False, True]),
    ]
    (row,) = (
        Packer(Limits(10, 5, 10), pad_powers_of_two=False)
        .pack(table(EXAMPLES_SCHEMA, *rows).coalesce(1))
        .collect()
    )
    assert (sorted(row.input_ids), row.n_loss_tokens) == ([5, 6, 7, 8], 2)
    assert Packer().pack(table(EXAMPLES_SCHEMA)).isEmpty()


def test_packing_is_independent_of_row_order_within_partition(table):
    rows = [(n, [n] * (n % 7 + 1), None) for n in range(60)]
    forward_df, reversed_df = (
        Packer(Limits(16, 4, 16)).pack(table(EXAMPLES_SCHEMA, *ordering).coalesce(1))
        for ordering in (rows, rows[::-1])
    )
    assert forward_df.collect() == reversed_df.collect()


def test_chat_loss_mask_covers_only_assistant_turns(table):
    # Synthetic conversation turns.
    turns = [
        (1, 2, "assistant", "Fine"),
        (1, 1, "user", "How are you"),
        (2, None, None, None),
        (None, 1, "user", "x"),
    ]
    turns_df = table(
        "conv_id long, turn int, role string, text string", *turns, turns[0]
    )
    chats_df = build_chat_examples(turns_df, end_id=9)
    split_chats_df = build_chat_examples(turns_df, end_id=9, max_turns=2)
    question, answer = reference_token_ids(["How are you", "Fine"])
    assert_same_rows(
        chats_df,
        [(1, [*question, 9, *answer, 9], [False] * 4 + [True] * 2), (2, [9], [False])],
    )
    assert_same_rows(
        split_chats_df.drop("loss_mask"),
        [(1, [*question, 9]), (1, [*answer, 9]), (2, [9])],
    )
