"""Text tokenization using a Hugging Face `tokenizers` file."""

import json
import os
import string
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickline.llm.text import (
    byte_class,
    column,
    cut,
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
    get_bytes_and_offsets,
    sanitize_text,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 5 << 20
_ENCODE_CALL_BYTES = 1 << 17
_WORDS_PER_RUN = 128
_MAX_CACHE_BYTES = 32 << 20

# Words are never split on characters used in special tokens such as <|endoftext|>.
_SPACES, _MARKS = " \n", "!\"#$%&'()*,-./:;?"
_SPACE, _PUNCTUATION, _ALPHANUMERIC = 1, 2, 3
_BYTE_CLASSES = np.select(
    [
        byte_class(chars.encode())
        for chars in (_SPACES, _MARKS, string.ascii_letters + string.digits)
    ],
    [_SPACE, _PUNCTUATION, _ALPHANUMERIC],
).astype(np.uint8)


def read_tokenizer(tokenizer_file: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level tokenizer in `TOKENIZER_DIR`.

    The file is read on the driver and its contents are serialized with the tasks.
    """
    return Path(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")


def token_ids(
    text: Column | str, end_id: int | None = None, tokenizer_file: str | None = None
) -> Column:
    """Tokenize the full text without adding special tokens, then append `end_id` if set. Null is treated as empty."""
    tokenizer_json = read_tokenizer(tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_json)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    encoder.encode(text_slice, end_id)
                    for text_slice in iter_text_slices(texts, _SLICE_BYTES)
                ]
            )

    return encode(sanitize_text(text))


def encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int | None
) -> Iterator[pa.RecordBatch]:
    """Replace a `text` column from `sanitize_text` with `ids`, for tasks that process the ids further in Python."""
    encoder = Encoder(tokenizer_json)
    for batch in batches:
        passthrough = batch.drop_columns("text")
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            yield passthrough[: len(texts)].append_column(
                "ids", encoder.encode(texts, end_id)
            )
            passthrough = passthrough[len(texts) :]
    # Python workers are reused, so this one would otherwise hold the memory while other workers run.
    del encoder
    pa.default_memory_pool().release_unused()


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of an id array serialized as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(id_lists.offsets.to_pylist())
            ],
            pa.int64(),
        )

    return checksum(column(ids))


class Encoder:
    """Tokenizer wrapper that encodes per word with a 32 MB cache when that matches the library's output."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(tokenizer_json))
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, texts: pa.LargeStringArray, end_id: int | None = None
    ) -> pa.ListArray:
        ids, offsets = (
            self._whole(texts)
            if self._token_bytes is None
            else self._word_by_word(texts)
        )
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def _whole(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.int32)], []
        for text_slice in iter_text_slices(texts, _ENCODE_CALL_BYTES):
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    text_slice.to_pylist(), add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
            lengths += map(len, id_lists)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    def _word_by_word(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = _find_token_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = cut(data, word_offsets).dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _recall(self, words: pa.LargeStringArray) -> pa.ListArray:
        # Build the hash table from the slice, which has fewer words than the cache.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(False)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [self._word_ids, self._new_words(words.take(cache_misses))]
        )
        if self._words.nbytes + self._word_ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, words.take(cache_misses)]),
                ids,
            )
        return ids.take(cache_indices)

    def _new_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Encode uncached words, concatenating them wherever tokens cannot merge across the boundary.

        One tokenizer call per word would cost more than the cache saves.
        """
        data, offsets = get_bytes_and_offsets(words)
        needs_split = ~_find_token_boundaries(data)[offsets]
        needs_split[::_WORDS_PER_RUN] = True
        ids, _ = self._whole(cut(data, offsets[needs_split]))
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag offsets where the byte-level pre-tokenizer always splits and neither side affects the other.

    These occur between a visible character and whitespace, between a letter or digit and punctuation, and after a
    single newline between visible characters.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_visible = byte_classes >= _PUNCTUATION
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    # These UTF-8 lead bytes cover U+00C0 to U+07FF, a range with no whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[1:-1] |= is_visible[:-1] & (byte_classes[1:] == _SPACE) | (
        byte_classes[:-1] == _ALPHANUMERIC
    ) & (byte_classes[1:] == _PUNCTUATION)
    return is_boundary


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and config.get("normalizer") is None
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            char in token["content"]
            for token in added_tokens
            for char in _SPACES + _MARKS
        )
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)],
        np.int32,
    )
