"""License notice detection using an exact set-similarity join between text blocks and templates.

Tokens are word bigrams. A block matches a template if it contains a given fraction of the template's tokens.
As in Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), tokens are ordered by ascending
corpus frequency, and length, prefix and positional filters prune pairs that cannot reach the threshold, with no
false negatives. Blocks overlap by half, so notices that span line breaks or block boundaries are still detected.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.license_notices import NOTICES, PHRASES
from tickline.llm.text import (
    byte_class,
    to_list_array,
    map_texts,
    runs,
    to_struct_array,
    get_bytes_and_offsets,
)
from tickline.sources.tables import create_small_dataframe
from tickline.sources.workspace import materialize

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_WORD_BYTES = byte_class(
    (string.digits + string.ascii_lowercase).encode() + bytes(range(0x80, 0x100))
)
_SCAN_SCHEMA = (
    "n_words long, phrases array<struct<word: long, label: string>>, "
    "blocks array<struct<word: long, tokens: array<int>>>"
)


def tokenize_words(text: str) -> list[str]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A to Z."""
    return [word.decode() for word in _WORD.findall(text.encode().lower())]


def scan_licenses(
    docs_df: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Scan `doc_id, text` rows for licenses and return one `doc_id, n_words, phrases, notices` row for each.

    `phrases` lists the starting `word` index and `label` of every phrase match. `notices` lists the starting `word`
    index, `label` and `containment` of every block that matches a template. Both are sorted and may be empty.
    Blocks are 2n words long with a stride of n, where n is the length of the longest template.
    Null text is treated as empty.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1")
    parser = _LicenseTextParser(notices, phrases)
    parsed_col = map_texts("text", parser.read, _SCAN_SCHEMA).alias("reading")
    # Materialize a surrogate key for each row, since doc_id may be null or duplicated.
    parsed_df = docs_df.select("doc_id", parsed_col).select(
        "doc_id", "reading.*", F.monotonically_increasing_id().alias("row")
    )
    parsed_df = materialize(parsed_df)

    matches_df = containment_join(
        parsed_df.select("row", F.inline("blocks")), parser.templates, min_containment
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("word", "label", "containment"))
    )
    joined_df = parsed_df.join(
        matches_df.groupBy("row").agg(sorted_matches.alias("notices")), "row", "left"
    )
    return joined_df.select(
        "doc_id",
        "n_words",
        "phrases",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def format_labels(*match_cols: str) -> Column:
    """Return the distinct labels in columns such as `phrases` and `notices` as a sorted, comma-separated string."""
    return F.array_join(
        F.sort_array(
            F.array_distinct(F.concat(*(f"{name}.label" for name in match_cols)))
        ),
        ",",
    )


def containment_join(
    blocks_df: DataFrame,
    templates: Sequence[tuple[str, set[int]]],
    min_containment: float,
) -> DataFrame:
    """Join each block to every template for which its containment is at least `min_containment`.

    Adds `label` and `containment` columns. Each block's `tokens` must be distinct.
    Only the templates and the frequencies of their tokens are collected and broadcast.
    """
    template_tokens = sorted(set().union(*(tokens for _, tokens in templates)))
    occurrences_df = blocks_df.select(F.explode("tokens").alias("token")).filter(
        F.col("token").isin(template_tokens)
    )
    token_counts = dict(occurrences_df.groupBy("token").count().collect())
    rank_by_token = {
        token: rank
        for rank, token in enumerate(
            sorted(template_tokens, key=lambda token: token_counts.get(token, 0))
        )
    }

    index_rows = []
    for label, tokens in templates:
        ranks = sorted(rank_by_token[token] for token in tokens)
        required_overlap = math.ceil(Fraction(str(min_containment)) * len(ranks))
        prefix = ranks[: len(ranks) - required_overlap + 1]
        index_rows += [
            (token, len(ranks) - position, required_overlap, ranks, label)
            for position, token in enumerate(prefix)
        ]
    index_schema = (
        "token int, template_rest int, needed int, template array<int>, label string"
    )
    prefix_index_df = create_small_dataframe(
        blocks_df.sparkSession, index_rows, index_schema
    )
    min_overlap = min((row[2] for row in index_rows), default=1)

    # Tokens absent from all templates cannot contribute to any overlap, so they are not ranked.
    rank_lookup = F.lit(
        [
            rank_by_token.get(token)
            for token in range(max(template_tokens, default=0) + 1)
        ]
    ).cast("array<int>")
    block_ranks = F.sort_array(
        F.array_compact(F.transform("tokens", lambda token: F.get(rank_lookup, token)))
    )
    n_tokens, required_overlap, intersection = (
        F.size("ranks"),
        F.col("needed"),
        F.array_intersect("ranks", "template"),
    )
    return (
        blocks_df.withColumn("ranks", block_ranks)
        .filter(n_tokens >= min_overlap)
        .select(
            "*",
            F.posexplode(F.slice("ranks", 1, n_tokens - min_overlap + 1)).alias(
                "position", "token"
            ),
        )
        .join(F.broadcast(prefix_index_df), "token")
        .filter(n_tokens >= required_overlap)
        .filter(
            F.least(n_tokens - F.col("position"), "template_rest") >= required_overlap
        )
        # The join emits a pair once per shared prefix token. Deduplicate by keeping the row for the rarest one.
        .filter(
            (F.array_min(intersection) == F.col("token"))
            & (F.size(intersection) >= required_overlap)
        )
        .select(
            *blocks_df.columns,
            "label",
            (F.size(intersection) / F.size("template")).alias("containment"),
        )
    )


class _LicenseTextParser:
    """Extracts phrase matches and token blocks from texts, keeping only tokens that appear in a template."""

    def __init__(
        self, notices: Sequence[tuple[str, str]], phrases: Mapping[str, str]
    ) -> None:
        notice_words = [(label, tokenize_words(text)) for label, text in notices]
        phrase_words = [
            (label, tokenize_words(text))
            for text, label in sorted(phrases.items(), key=lambda item: item[1])
        ]
        if any(len(words) < 2 for _, words in notice_words) or not all(
            words for _, words in phrase_words
        ):
            raise ValueError("A notice needs at least two words, and a phrase one")
        self._vocabulary = sorted(
            {word for _, words in notice_words + phrase_words for word in words}
        )
        word_to_id = {word: index for index, word in enumerate(self._vocabulary)}
        notice_bigrams = [
            (label, [word_to_id[a] << 32 | word_to_id[b] for a, b in pairwise(words)])
            for label, words in notice_words
        ]
        self._pairs = np.unique(
            np.array(
                [bigram for _, bigrams in notice_bigrams for bigram in bigrams],
                np.int64,
            )
        )
        self._phrases = [
            [word_to_id[word] for word in words] for _, words in phrase_words
        ]
        self._labels = [label for label, _ in phrase_words]
        self._stride = max((len(words) for _, words in notice_words), default=1)
        self.templates = [
            (label, set(np.searchsorted(self._pairs, bigrams).tolist()))
            for label, bigrams in notice_bigrams
        ]

    def read(self, texts: pa.Array) -> pa.StructArray:
        words = runs(*get_bytes_and_offsets(pc.ascii_lower(texts)), _WORD_BYTES)
        word_ids = pc.index_in(
            words.values, pa.array(self._vocabulary, pa.large_string())
        )
        in_vocab_indices = np.flatnonzero(word_ids.is_valid().to_numpy(False))
        text_indices = np.searchsorted(words.offsets, in_vocab_indices, "right") - 1
        # Pack the text index into the high 32 bits and the word index within that text into the low 32 bits.
        positions = text_indices << 32 | (
            in_vocab_indices - words.offsets[text_indices]
        )
        word_ids = word_ids.drop_null().to_numpy().astype(np.int64)
        text_boundaries = np.arange(len(texts) + 1) << 32
        return to_struct_array(
            n_words=np.diff(words.offsets),
            phrases=self._find_phrases(positions, word_ids, text_boundaries),
            blocks=self._blocks(positions, word_ids, text_boundaries),
        )

    def _find_phrases(
        self, positions: np.ndarray, word_ids: np.ndarray, text_boundaries: np.ndarray
    ) -> pa.ListArray:
        is_start = np.ones((len(positions), len(self._phrases)), bool)
        for index, phrase in enumerate(self._phrases):
            for offset, word_id in enumerate(phrase):
                is_start[:, index] &= (np.roll(word_ids, -offset) == word_id) & (
                    np.roll(positions, -offset) == positions + offset
                )
        start_indices, phrase_indices = np.nonzero(is_start)
        matches = to_struct_array(
            word=positions[start_indices] & 0xFFFFFFFF,
            label=pa.array(self._labels, pa.string()).take(phrase_indices),
        )
        return to_list_array(
            matches, np.searchsorted(positions[start_indices], text_boundaries)
        )

    def _blocks(
        self, positions: np.ndarray, word_ids: np.ndarray, text_boundaries: np.ndarray
    ) -> pa.ListArray:
        bigrams = word_ids[:-1] << 32 | word_ids[1:]
        is_template_bigram = (np.diff(positions) == 1) & np.isin(bigrams, self._pairs)
        positions = positions[:-1][is_template_bigram]
        tokens = np.searchsorted(self._pairs, bigrams[is_template_bigram])
        word_indices = positions & 0xFFFFFFFF
        current_block_tokens = np.stack(
            [positions - word_indices % self._stride, tokens], axis=1
        )
        previous_block_tokens = current_block_tokens[word_indices >= self._stride] - [
            self._stride,
            0,
        ]
        block_tokens = np.unique(
            np.concatenate([current_block_tokens, previous_block_tokens]), axis=0
        )
        block_starts, token_offsets = np.unique(block_tokens[:, 0], return_index=True)
        token_lists = to_list_array(
            block_tokens[:, 1].astype(np.int32),
            np.append(token_offsets, len(block_tokens)),
        )
        return to_list_array(
            to_struct_array(word=block_starts & 0xFFFFFFFF, tokens=token_lists),
            np.searchsorted(block_starts, text_boundaries),
        )
