"""Vectorized operations on Arrow string buffers that avoid allocating a Python object per word."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 1 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def byte_class(byte_values: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE = byte_class(b" \t\n\v\f\r")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch limit for Python workers from 64 MB to 4 MB, unless the session sets it explicitly.

    Encoding expands texts severalfold, and both the JVM and Python hold a batch while the next is in flight.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 << 20)


def column(name: Column | str) -> Column:
    return F.col(name) if isinstance(name, str) else name


def map_texts(
    text: Column | str,
    func: Callable[[pa.LargeStringArray], pa.Array],
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of whole texts in an Arrow UDF, returning one value per text.

    To bound worker memory, each slice holds at most `slice_bytes`, or a single oversized text. Slices are never empty.
    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    @F.arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )

    return map_batch(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(column(text).cast("string"), F.lit("")))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.LargeStringArray]:
    texts = texts.cast(pa.large_string())
    _, offsets = get_bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield texts[start:end]
        start = end


def get_bytes_and_offsets(
    texts: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and its offsets: the start of each text, followed by the end of the last."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from bytes and offsets. The inverse of `get_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


class TextSpans(NamedTuple):
    """Text spans, such as words or lines, in document order."""

    values: pa.LargeStringArray
    starts: np.ndarray
    ends: np.ndarray
    # The spans of text i have indices in [offsets[i], offsets[i + 1]).
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return owners(self.offsets)


def runs(data: np.ndarray, offsets: np.ndarray, class_lookup: np.ndarray) -> TextSpans:
    """Split each text into maximal runs of the same byte class. Class 0, or false, marks delimiters."""
    byte_classes = np.zeros(len(data) + 2, np.uint8)
    np.take(class_lookup.astype(np.uint8), data, out=byte_classes[1:-1], mode="wrap")
    in_span = byte_classes > 0
    is_boundary = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_span[1:])
    ends = np.flatnonzero(is_boundary & in_span[:-1])
    return TextSpans(
        cut(data[in_span[1:-1]], lengths_to_offsets(ends - starts)),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def dense_ids(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as consecutive integer ids starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return `dense_ids` for pairs of dense ids."""
    return dense_ids(left << 32 | right)


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing to unsigned 64-bit values in place."""
    # The multipliers come from the SplitMix64 generator.
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x94D049BB133111EB)
    return hashes


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
