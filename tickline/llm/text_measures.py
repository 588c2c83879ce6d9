"""Exact per-document text metrics used to evaluate quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tickline.llm.text import (
    WHITESPACE,
    TextSpans,
    byte_class,
    dense_ids,
    map_texts,
    pair_ids,
    runs,
    segment_sums,
    to_struct_array,
    get_bytes_and_offsets,
)

TEXT_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_lines": "lines that have a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words in three-word windows that occur more than once",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words of several characters in capitals",
    "n_top_word": "occurrences of the commonest word",
}

_SYMBOLS = byte_class(b"#*$%&|<>")
_NON_NEWLINE = ~byte_class(b"\n")
_SLICE_BYTES = 1 << 18


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of all `TEXT_METRICS`. Every metric is zero for a null or blank text."""
    return map_texts(
        text,
        _compute_batch_metrics,
        ", ".join(f"{name} long" for name in TEXT_METRICS),
        _SLICE_BYTES,
    )


def _compute_batch_metrics(texts: pa.LargeStringArray) -> pa.StructArray:
    data, offsets = get_bytes_and_offsets(texts)
    words = runs(data, offsets, ~WHITESPACE)
    encoded = words.values.dictionary_encode()
    doc_indices = words.owners
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy().astype(np.int64)

    def sum_per_doc(values_by_word_id: np.ndarray) -> np.ndarray:
        return segment_sums(values_by_word_id[word_ids], words.offsets)

    lengths = pc.utf8_length(vocabulary).to_numpy()
    doc_word_ids = pair_ids(doc_indices, word_ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, doc_indices, np.bincount(doc_word_ids)[doc_word_ids])
    n_lines, n_dup_lines = _count_lines(runs(data, offsets, _NON_NEWLINE), words)
    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=sum_per_doc(lengths),
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(_SYMBOLS.take(data)), offsets)
        ),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=segment_sums(
            _in_repeated_window(doc_word_ids, doc_indices), words.offsets
        ),
        n_letter_words=sum_per_doc(_has_letter(vocabulary)),
        n_upper_words=sum_per_doc(
            pc.utf8_is_upper(vocabulary).to_numpy(False) & (lengths > 1)
        ),
        n_top_word=top_word_counts,
    )


def _has_letter(words: pa.LargeStringArray) -> np.ndarray:
    return pc.match_substring_regex(words, r"\pL").to_numpy(False)


def _count_lines(lines: TextSpans, words: TextSpans) -> tuple[np.ndarray, np.ndarray]:
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(pair_ids(lines.owners, dense_ids(lines.values)), return_index=True)[1]
    ] = False
    return segment_sums(has_word, lines.offsets), segment_sums(
        is_duplicate, lines.offsets
    )


def _in_repeated_window(
    doc_word_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Flag words in trigrams that repeat within a document. `doc_word_ids` identify distinct (document, word) pairs."""
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigram_ids = pair_ids(
        pair_ids(doc_word_ids[starts], doc_word_ids[starts + 1]),
        doc_word_ids[starts + 2],
    )
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated
