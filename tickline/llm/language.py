"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and are bit-sliced,
with one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of the languages that contain it.
Counting the set bits per language over a text and correcting for expected false positives gives each language's
coverage of the text. The language with the highest coverage is predicted.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.text import (
    map_texts,
    lengths_to_offsets,
    owners,
    mix_hash_bits,
    segment_sums,
    iter_text_slices,
    to_struct_array,
    sanitize_text,
)
from tickline.parallel import shuffle_partitions
from tickline.sources.tables import create_small_dataframe
from tickline.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_NGRAM_ORDERS = (1, 3, 4)
_SLOT_BITS = 21
_NUM_HASHES = 2
_FILTERS_SCHEMA = "bit int, lang string, false_positive_rate double, slots binary"
_SLICE_BYTES = _STRETCH = 1 << 17
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. `languages[i]` uses bit `i % 8` of `planes[i // 8]`. Each plane takes 2 MB."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def train(
        cls,
        examples_df: DataFrame,
        texts_per_language: int = 2_000,
        min_rate: float = 2e-6,
        min_relative_rate: float = 0.2,
    ) -> "LanguageFilters":
        """Train filters on the `text` and `lang` columns, dropping duplicates and rows where either is null.

        Languages with more than `texts_per_language` distinct texts are downsampled to roughly that many by text
        hash. A filter includes n-grams whose frequency within the language is at least `min_rate`, which caps it at
        `1 / min_rate` n-grams. An n-gram is excluded if its frequency is below `min_relative_rate` times its frequency
        in another language. This stops quotations and shared boilerplate from adding every n-gram to every filter.
        """
        labelled_df = examples_df.select("text", "lang").dropna()
        # Count distinct texts: row counts would downsample a heavily duplicated language to almost nothing.
        distinct_count = F.greatest(F.approx_count_distinct("text"), F.lit(1))
        text_counts = dict(
            labelled_df.groupBy("lang").agg(distinct_count).take(MAX_LANGUAGES + 1)
        )
        if len(text_counts) > MAX_LANGUAGES:
            raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages")
        languages = sorted(text_counts)
        sample_fractions = [
            (lang, bit, texts_per_language / text_counts[lang])
            for bit, lang in enumerate(languages)
        ]
        spark = examples_df.sparkSession
        sample_df = (
            labelled_df.join(
                F.broadcast(
                    create_small_dataframe(
                        spark, sample_fractions, "lang string, bit int, share double"
                    )
                ),
                "lang",
            )
            .filter(
                F.pmod(F.xxhash64("text"), F.lit(1 << 48)) < F.col("share") * (1 << 48)
            )
            .select("bit", sanitize_text("text").alias("text"))
            .distinct()
            .repartition(shuffle_partitions(spark), "text")
        )
        ngram_table = _select_frequent_ngrams(
            sample_df, min_rate, min_relative_rate
        ).toArrow()
        return cls.of(
            languages,
            ngram_table["bit"].to_numpy(),
            ngram_table["ngram"].to_numpy().view(np.uint64),
        )

    @classmethod
    def of(
        cls, languages: list[str], bits: np.ndarray, ngrams: np.ndarray
    ) -> "LanguageFilters":
        """Build filters by inserting each hashed n-gram `ngrams[i]` into the filter for `languages[bits[i]]`."""
        planes = _empty_bit_planes(len(languages))
        for slots in _slot_indices(ngrams):
            np.bitwise_or.at(
                planes, (bits // 8, slots), (1 << bits % 8).astype(np.uint8)
            )
        n_set_bits = np.array(
            [
                np.count_nonzero(planes[bit // 8] & (1 << bit % 8))
                for bit in range(len(languages))
            ]
        )
        return cls(languages, planes, (n_set_bits / (1 << _SLOT_BITS)) ** _NUM_HASHES)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageFilters":
        """Load filters written by `save`. They produce the same predictions and scores as the originals."""
        rows = sorted(
            spark.read.schema(_FILTERS_SCHEMA).parquet(path).collect(),
            key=lambda row: row.bit,
        )
        planes = _empty_bit_planes(len(rows))
        for row in rows:
            planes[row.bit // 8] |= (
                np.unpackbits(np.frombuffer(row.slots, np.uint8)) << row.bit % 8
            )
        return cls(
            [row.lang for row in rows],
            planes,
            np.array([row.false_positive_rate for row in rows]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the filters to Parquet, one row per language. Fail without overwriting if the path exists."""
        rows = [
            (
                bit,
                lang,
                float(rate),
                np.packbits(self.planes[bit // 8] & (1 << bit % 8)).tobytes(),
            )
            for bit, (lang, rate) in enumerate(
                zip(self.languages, self.false_positive_rates, strict=True)
            )
        ]
        create_small_dataframe(spark, rows, _FILTERS_SCHEMA).write.parquet(
            path, compression="zstd"
        )

    def identify(self, text_col: Column | str) -> Column:
        """Predict the language of each text as a struct of `lang`, `score` and `margin`.

        `score` is the fraction of the text's n-grams found in the language, and `margin` is the gap to the
        second-highest score. Ties are broken by language order. The result is `und` with score 0 if the text is
        null or has no letters, or if no languages were trained.
        """
        return map_texts(
            text_col,
            self._identify,
            "lang string, score double, margin double",
            _SLICE_BYTES,
        )

    def coverage(self, hits: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Convert hits per text and language to the fraction of n-grams matched, corrected for false positives."""
        fp_rates = self.false_positive_rates
        return np.clip(
            (hits / np.maximum(totals, 1)[:, None] - fp_rates) / (1 - fp_rates), 0, 1
        )

    def popcounts(
        self, ngrams: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Count Bloom filter hits per text and language."""
        probes = _slot_indices(ngrams)
        counts = np.zeros((n_texts, 8 * len(self.planes)))
        for index, plane in enumerate(self.planes):
            masks = np.bitwise_and.reduce([plane.take(slots) for slots in probes])
            histogram = np.bincount(
                text_indices * 256 + masks, minlength=256 * n_texts
            ).reshape(n_texts, 256)
            counts[:, 8 * index : 8 * index + 8] = histogram @ _BYTE_TO_BITS
        return counts[:, : len(self.languages)]

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        hits = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros(len(texts))
        code_points, offsets = _normalize_code_points(texts)
        for ngrams, counts in _hash_ngrams(code_points, offsets):
            hits += self.popcounts(
                ngrams, owners(lengths_to_offsets(counts)), len(texts)
            )
            totals += counts
        # Pad with two zero columns so that the top two scores exist even with fewer than two languages.
        scores = np.pad(self.coverage(hits, totals), ((0, 0), (0, 2)))
        best_index = np.where(totals > 0, scores.argmax(axis=1), len(self.languages))
        second_score, best_score = np.sort(scores, axis=1)[:, -2:].T
        return to_struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(best_index),
            score=best_score,
            margin=best_score - second_score,
        )


def filter_by_language(
    docs_df: DataFrame,
    filters: LanguageFilters,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows identified as one of `languages` (default: all trained) with a score of at least `min_score`."""
    prediction = filters.identify(text_col)
    return docs_df.filter(
        prediction["lang"].isin(list(languages or filters.languages))
        & (prediction["score"] >= min_score)
    )


def _select_frequent_ngrams(
    sample_df: DataFrame, min_rate: float, min_relative_rate: float
) -> DataFrame:
    partial_counts_df = sample_df.mapInArrow(
        _count_ngrams, "bit int, ngram long, n long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("bit", "ngram").agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("bit").agg(F.sum("n").alias("total"))
    rate = F.col("n") / F.col("total")
    return (
        counts_df.join(F.broadcast(totals_df), "bit")
        .filter(rate >= min_rate)
        .withColumn(
            "relative_rate", rate / F.max(rate).over(Window.partitionBy("ngram"))
        )
        .filter(F.col("relative_rate") >= min_relative_rate)
        .select("bit", "ngram")
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bit in pc.unique(batch["bit"]):
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["bit"], bit))
            ):
                for ngrams, _ in _hash_ngrams(*_normalize_code_points(texts)):
                    unique_ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "bit": pa.repeat(bit, len(counts)),
                            "ngram": unique_ngrams,
                            "n": counts,
                        }
                    )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and text offsets. Zeros replace non-letters and pad each text on both sides."""
    padding = " " * (max(_NGRAM_ORDERS) - 1)
    padded = [f"{padding}{text}{padding}" for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    normalized = code_points * np.char.isalpha(code_points.view("<U1"))
    return normalized, lengths_to_offsets(np.fromiter(map(len, padded), np.int64))


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their counts per text. An n-gram spans at most one word and its two boundaries.

    Results are yielded per chunk and n-gram order, so memory used for hashing is bounded regardless of text length.
    """
    overlap = max(_NGRAM_ORDERS) - 1
    for start in range(0, len(code_points) - overlap, _STRETCH):
        chunk = code_points[start : start + _STRETCH + overlap].astype(np.uint64)
        size, is_letter = len(chunk) - overlap, chunk > 0
        hashes = np.ones(size, np.uint64)
        is_within_word = np.ones(size, bool)
        for order in range(1, max(_NGRAM_ORDERS) + 1):
            hashes = mix_hash_bits(hashes + chunk[order - 1 :][:size])
            if order > 2:
                is_within_word &= is_letter[order - 2 :][:size]
            if order in _NGRAM_ORDERS:
                is_valid = is_letter[:size] if order == 1 else is_within_word
                yield hashes[is_valid], segment_sums(
                    is_valid, np.clip(offsets - start, 0, size)
                )


def _empty_bit_planes(n_languages: int) -> np.ndarray:
    return np.zeros((-(-n_languages // 8), 1 << _SLOT_BITS), np.uint8)


def _slot_indices(ngrams: np.ndarray) -> list[np.ndarray]:
    signed = ngrams.view(np.int64)
    return [
        signed >> (64 - probe * _SLOT_BITS) & ((1 << _SLOT_BITS) - 1)
        for probe in range(1, _NUM_HASHES + 1)
    ]
