"""Pack examples into training sequences subject to three limits: tokens, segments and tokens included in the loss.

This is vector bin packing with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing"
(2011). Each step picks, among the segments that fit, the one whose demand vector has the largest weighted dot product
with the remaining capacity. Each task packs from a bounded pool that it keeps refilling, so no shuffle is needed.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.text import (
    limit_arrow_batch_size,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    sanitize_text,
)
from tickline.llm.tokens import encode_batches, read_tokenizer, token_ids

_SEQUENCES_SCHEMA = (
    "input_ids array<int>, n_tokens int, n_loss_tokens int, loss_spans array<struct<offset: int, length: int>>, "
    "segments array<struct<example_id: long, start: long, length: int, example_tokens: long, offset: int>>"
)
_SEQUENCES_PER_BATCH = 256


class Limits(NamedTuple):
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class Segment(NamedTuple):
    example_id: int | None
    start: int
    example_tokens: int
    ids: np.ndarray
    bears_loss: np.ndarray

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, np.count_nonzero(self.bears_loss)


def build_chat_examples(
    turns: DataFrame,
    end_id: int,
    tokenizer_file: str | None = None,
    target_role: str = "assistant",
    max_turns: int = 256,
) -> DataFrame:
    """Build one example per conversation from `conv_id, turn, role, text`, with loss only on `target_role` turns.

    Each turn ends with `end_id`. Turns are deduplicated, and those with a null `conv_id` are dropped.
    Long conversations are split into a new example every `max_turns` turn numbers to bound memory use per task.
    """
    deduped = (
        turns.select("conv_id", "turn", "role", "text")
        .dropna(subset="conv_id")
        .distinct()
    )
    is_target = F.col("role").eqNullSafe(target_role).alias("learned")
    encoded = deduped.select(
        "conv_id",
        "turn",
        is_target,
        token_ids("text", end_id, tokenizer_file).alias("ids"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "learned", "ids")))
    chunk_index = F.floor(F.col("turn") / max_turns)
    chats = encoded.groupBy(F.col("conv_id").alias("example_id"), chunk_index).agg(
        sorted_turns.alias("turns")
    )
    masks = F.transform(
        "turns", lambda turn: F.array_repeat(turn["learned"], F.size(turn["ids"]))
    )
    return chats.select(
        "example_id",
        F.flatten("turns.ids").alias("ids"),
        F.flatten(masks).alias("loss_mask"),
    )


@dataclass(frozen=True)
class Packer:
    """Packs examples into rows of `sequence_id, input_ids, n_tokens, n_loss_tokens, loss_spans, segments`.

    Each segment maps a slice of an example to its offset in the sequence. An example is split only if it exceeds a
    limit on its own, and every token belongs to exactly one segment. Examples are not deduplicated, so duplicates are
    trained on again. `input_ids` is padded to the token limit, unless its length is a power of two and
    `pad_powers_of_two` is false. Sequence ids are unique but not consecutive. The output depends on partitioning but
    not on row order within a partition, so task retries produce the same sequences.
    """

    limits: Limits = Limits()
    pad_id: int = 0
    pad_powers_of_two: bool = True
    pool_size: int = 2048

    def __post_init__(self) -> None:
        if min(*self.limits, self.pool_size) < 1:
            raise ValueError("Limits and pool size must be at least 1")

    def pack(self, examples: DataFrame) -> DataFrame:
        """Pack rows of `example_id, ids` with an optional boolean array column `loss_mask`.

        Null token ids and empty examples are dropped. Tokens with no mask entry are included in the loss.
        """
        mask = F.col("loss_mask") if "loss_mask" in examples.columns else F.lit(None)
        df = examples.select(
            F.col("example_id").cast("long"),
            F.col("ids").cast("array<int>"),
            mask.cast("array<boolean>").alias("mask"),
        )
        return _pack_partitions(df, self._pack)

    def pack_documents(
        self, docs: DataFrame, end_id: int, tokenizer_file: str | None = None
    ) -> DataFrame:
        """Tokenize and pack `doc_id, text` in one pass, with loss on all tokens. Null text encodes to just `end_id`."""
        tokenizer_spec = read_tokenizer(tokenizer_file)
        df = docs.select(
            F.col("doc_id").cast("long").alias("example_id"),
            sanitize_text("text").alias("text"),
        )
        return _pack_partitions(
            df,
            lambda batches: self._pack(encode_batches(batches, tokenizer_spec, end_id)),
        )

    def _pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            segment
            for batch in batches
            for segment in _split_into_segments(batch, self.limits)
        )
        packed = fill_sequences(segments, self.limits, self.pool_size)
        while sequences := list(islice(packed, _SEQUENCES_PER_BATCH)):
            yield _build_sequence_batch(
                sequences, self.limits.tokens, self.pad_id, self.pad_powers_of_two
            )


def unpack_segments(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per segment, with its `sequence_id` and its slice of `input_ids` as `ids`."""
    segments = sequences.select("sequence_id", "input_ids", F.inline("segments"))
    return segments.withColumn(
        "ids", F.slice("input_ids", F.col("offset") + 1, "length")
    ).drop("input_ids")


def fill_sequences(
    segments: Iterable[Segment], limits: Limits, pool_size: int
) -> Iterator[list[Segment]]:
    """Greedily pack sequences from a bounded pool of segments, refilling the pool after each sequence."""
    segments = iter(segments)
    capacity = np.array(limits, np.float64)
    pool: dict[int, Segment] = {}
    demands = np.zeros((len(limits), pool_size))
    free_slots = list(range(pool_size - 1, -1, -1))
    while True:
        while free_slots and (segment := next(segments, None)):
            if len(segment.ids) == limits.tokens:
                yield [segment]
            else:
                slot = free_slots.pop()
                pool[slot], demands[:, slot] = segment, segment.demand
        if not pool:
            return
        # Normalise each dimension by its limit and weight it by the pool's total demand in that dimension.
        weights = demands.sum(axis=1) / capacity**3
        remaining, fits, selected_slots = capacity, demands[1] > 0, []
        while len(selected_slots) < limits.segments:
            slot = int(((weights * remaining) @ demands * fits).argmax())
            if not fits[slot]:
                break
            selected_slots.append(slot)
            remaining = remaining - demands[:, slot]
            fits &= (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            fits[slot] = False
        demands[:, selected_slots] = 0
        free_slots += selected_slots
        yield [pool.pop(slot) for slot in selected_slots]


def _pack_partitions(df: DataFrame, pack: Callable) -> DataFrame:
    limit_arrow_batch_size(df.sparkSession)
    ordered = df.withColumn("place", F.xxhash64(*df.columns)).sortWithinPartitions(
        "place", "example_id"
    )
    return ordered.mapInArrow(pack, _SEQUENCES_SCHEMA).select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def _split_into_segments(batch: pa.RecordBatch, limits: Limits) -> Iterator[Segment]:
    masks = batch["mask"] if "mask" in batch.column_names else pa.nulls(len(batch))
    for example_id, tokens, mask in zip(
        batch["example_id"].to_pylist(), batch["ids"], masks, strict=True
    ):
        if not tokens.is_valid:
            continue
        loss_mask = np.ones(len(tokens), bool)
        if mask.is_valid:
            loss_mask[: len(mask)] = (
                mask.values[: len(tokens)].fill_null(True).to_numpy(False)
            )
        ids = tokens.values
        if ids.null_count:
            ids, loss_mask = ids.drop_null(), loss_mask[ids.is_valid().to_numpy(False)]
        ids, start = ids.to_numpy(), 0
        while start < len(ids):
            end = min(start + limits.tokens, len(ids))
            if np.count_nonzero(loss_mask[start:end]) > limits.loss_tokens:
                end = start + int(
                    np.flatnonzero(loss_mask[start:end])[limits.loss_tokens]
                )
            # Copy the slices so a pooled segment does not keep its entire batch in memory.
            yield Segment(
                example_id,
                start,
                len(ids),
                ids[start:end].copy(),
                loss_mask[start:end].copy(),
            )
            start = end


def _build_sequence_batch(
    sequences: list[list[Segment]], max_len: int, pad_id: int, pad_powers_of_two: bool
) -> pa.RecordBatch:
    segments = [segment for sequence in sequences for segment in sequence]
    segment_counts = np.array([len(sequence) for sequence in sequences])
    segment_lengths = np.array([len(segment.ids) for segment in segments], np.int32)
    segment_offsets = lengths_to_offsets(segment_counts)
    token_offsets = lengths_to_offsets(segment_lengths)
    n_tokens = np.diff(token_offsets[segment_offsets]).astype(np.int32)

    token_mask = np.arange(max_len) < n_tokens[:, None]
    ids = np.full(token_mask.shape, pad_id, np.int32)
    loss_mask = np.zeros(token_mask.shape, bool)
    ids[token_mask] = np.concatenate([segment.ids for segment in segments])
    loss_mask[token_mask] = np.concatenate([segment.bears_loss for segment in segments])
    output_lens = np.where(
        pad_powers_of_two | (n_tokens & (n_tokens - 1) > 0), max_len, n_tokens
    )
    rows, edges = np.nonzero(np.diff(loss_mask, axis=1, prepend=False, append=False))
    spans = to_struct_array(
        offset=edges[::2].astype(np.int32),
        length=(edges[1::2] - edges[::2]).astype(np.int32),
    )

    segment_structs = to_struct_array(
        example_id=pa.array([segment.example_id for segment in segments], pa.int64()),
        start=pa.array([segment.start for segment in segments], pa.int64()),
        length=segment_lengths,
        example_tokens=pa.array(
            [segment.example_tokens for segment in segments], pa.int64()
        ),
        offset=(
            token_offsets[:-1]
            - np.repeat(token_offsets[segment_offsets[:-1]], segment_counts)
        ).astype(np.int32),
    )
    return pa.record_batch(
        {
            "input_ids": to_list_array(
                ids[np.arange(max_len) < output_lens[:, None]],
                lengths_to_offsets(output_lens),
            ),
            "n_tokens": n_tokens,
            "n_loss_tokens": loss_mask.sum(axis=1, dtype=np.int32),
            "loss_spans": to_list_array(
                spans, np.searchsorted(rows[::2], np.arange(len(sequences) + 1))
            ),
            "segments": to_list_array(segment_structs, segment_offsets),
        }
    )
