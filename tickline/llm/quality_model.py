"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Uses the FTRL-Proximal updates from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). L1
regularisation keeps most weights at zero, so scoring is a sparse dot product with a text's features. Shards of the
training data are fitted in parallel, and their coefficients are averaged, weighted by accumulated gradient norm.
"""

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.text import (
    WHITESPACE,
    byte_class,
    map_texts,
    owners,
    runs,
    mix_hash_bits,
    segment_sums,
    iter_text_slices,
    get_bytes_and_offsets,
    sanitize_text,
)
from tickline.sources.workspace import materialize

_FEATURE_BITS = 20
_BIAS_INDEX = 1 << _FEATURE_BITS
_REPEAT_FLAG = 1

# Treat each run of punctuation as a separate token, so "word###" shares a feature with "other###".
_TOKEN_CLASSES = ~WHITESPACE * (1 + byte_class(string.punctuation.encode()))


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 6

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the regularisation terms."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit on rows of (distinct feature indices, values) and return the weights and summed squared gradients."""
        z = np.zeros(_BIAS_INDEX + 1)
        n = np.zeros(_BIAS_INDEX + 1)
        for epoch in range(self.epochs):
            for row_index in np.random.default_rng(epoch).permutation(len(rows)):
                features, values = rows[row_index]
                n_old = n[features]
                weights = self.weights(z[features], n_old)
                gradient = (_sigmoid(weights @ values) - labels[row_index]) * values
                n[features] = n_new = n_old + gradient**2
                z[features] += (
                    gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
        return self.weights(z, n), n


class SparseRows(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        split_indices = self.offsets[1:-1]
        return list(
            zip(
                np.split(self.features, split_indices),
                np.split(self.values, split_indices),
                strict=True,
            )
        )


@dataclass(frozen=True)
class QualityModel:
    """Sparse model storing the non-zero weights and their feature indices (at most 2^20, plus the bias)."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        ftrl: FtrlParams = FtrlParams(),
        rows_per_shard: int = 2_000,
    ) -> "QualityModel":
        """Train on the columns `text` and `label` (1 for high quality, 0 for low quality).

        Unlabelled rows are dropped, null text is treated as empty, and rows are deduplicated. Sharding and row order
        depend only on the data, so training is reproducible across clusters. With no examples, every score is 0.5.
        """

        def fit_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
            rows = [
                row
                for texts in iter_text_slices(shard["text"].combine_chunks())
                for row in extract_ngram_features(texts).rows()
            ]
            weights, grad_sq_sum = ftrl.fit(rows, shard["label"].to_numpy())
            nonzero = np.flatnonzero(weights)
            return pa.table(
                {
                    "feature": nonzero,
                    "weight": weights[nonzero],
                    "evidence": np.sqrt(grad_sq_sum[nonzero]),
                }
            )

        labelled = examples.select(
            sanitize_text("text").alias("text"), F.col("label").cast("double")
        ).dropna()
        labelled = materialize(labelled.distinct())
        n_shards = max(math.ceil(labelled.count() / rows_per_shard), 1)
        merged = (
            labelled.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(fit_shard, "feature long, weight double, evidence double")
            .groupBy("feature")
            .agg(
                (F.sum(F.col("weight") * F.col("evidence")) / F.sum("evidence"))
                .cast("float")
                .alias("weight")
            )
            .toArrow()
        )
        return cls(merged["feature"].to_numpy(), merged["weight"].to_numpy())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`. Its scores are identical to the original's."""
        table = spark.read.parquet(path).toArrow()
        return cls(table["feature"].to_numpy(), table["weight"].to_numpy())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table of `feature, weight`. Fails if the path already exists."""
        weights = pa.table({"feature": self.features, "weight": self.weights})
        spark.createDataFrame(weights).write.parquet(path, compression="zstd")

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality. Null text is scored as an empty string."""
        return map_texts(text, self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        dense_weights = np.zeros(_BIAS_INDEX + 1, np.float32)
        dense_weights[self.features] = self.weights
        features, values, offsets = extract_ngram_features(texts)
        return pa.array(
            _sigmoid(
                segment_sums(dense_weights[features] * values, offsets, np.float64)
            )
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Join `doc_id, text` to `doc_id, label` and return `text, label` for up to `max_examples` ids, sampled by hash.

    Only the sampled ids are broadcast, which avoids shuffling the corpus. Null ids and labels are dropped. Multiple
    labels for an id are averaged, and if it has multiple texts, the first in sort order is used.
    """
    mean_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled = mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    joined = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return (
        joined.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )


def extract_ngram_features(texts: pa.LargeStringArray) -> SparseRows:
    """Return the L2-normalised square roots of each text's hashed unigram and bigram counts, plus a bias term.

    N-grams are built from both tokens and token shapes. A shape encodes case, digits and length, or flags an
    immediately repeated bigram. Shapes let patterns such as all caps or repetition generalise to unseen words.
    """
    tokens = runs(*get_bytes_and_offsets(texts), _TOKEN_CLASSES)
    encoded = tokens.values.dictionary_encode()
    row_ids = tokens.owners
    vocab = encoded.dictionary
    ids = encoded.indices.to_numpy()
    same_row = row_ids[1:] == row_ids[:-1]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocab.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )[ids]
    shapes = _token_shapes(vocab)[ids]
    shapes[3:][
        (row_ids[3:] == row_ids[:-3]) & (ids[3:] == ids[1:-2]) & (ids[2:-1] == ids[:-3])
    ] = _REPEAT_FLAG
    keys = [np.arange(len(texts)) << 32 | _BIAS_INDEX]
    for unigrams in (hashes, mix_hash_bits(shapes)):
        bigrams = mix_hash_bits(unigrams[:-1] * np.uint64(3) + unigrams[1:])
        for ngram_row_ids, ngrams in (
            (row_ids, unigrams),
            (row_ids[1:][same_row], bigrams[same_row]),
        ):
            keys.append(
                ngram_row_ids << 32
                | (ngrams >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
            )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    features = keys.astype(np.int32)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    values = np.sqrt(counts / segment_sums(counts, offsets)[owners(offsets)]).astype(
        np.float32
    )
    values[offsets[1:] - 1] = 1
    return SparseRows(features, values, offsets)


def _token_shapes(tokens: pa.Array) -> np.ndarray:
    shapes = np.minimum(pc.utf8_length(tokens).to_numpy(), 15) // 3 + 1
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shapes = 2 * shapes + predicate(tokens).to_numpy(False)
    return shapes.astype(np.uint64)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
