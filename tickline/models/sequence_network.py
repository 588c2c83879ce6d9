"""A small convolutional network over the packed sequences, with data-parallel training on Spark.

Each event is encoded as its token embedding plus a projection of its wait time and hour. Padding and consecutive
duplicate events are masked out. A causal convolution covers each event and the two before it, followed by max and
mean pooling over the sequence and a logistic output layer.

Training uses local SGD with model averaging: in each round, every shard starts from the shared weights and
runs Adam over its own rows, and Spark averages the results. Tasks emit weights rather than training rows. Shard
assignment and row order are derived from the ids, so the result doesn't depend on the cluster used for training.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tickline.functions.batches import to_matrix
from tickline.models.evaluation import is_held_out, is_labelled, compute_ranking_metrics
from tickline.operators.packing import SEQUENCE_ARRAYS
from tickline.sources.files import Files, join
from tickline.sources.lake import PARQUET
from tickline.sources.reports import report
from tickline.sources.workspace import materialize

EMBEDDING_DIM = 8
KERNEL_SIZE = 3
NUM_CHANNELS = 16

TRAINING_ROUNDS = 8
MINIBATCH_SIZE = 64
WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class SequenceNetwork:
    """A sorted token vocabulary and a flat vector of all weights. Out-of-vocabulary tokens share one embedding."""

    tokens: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, tokens: list[int], failure_rate: float, seed: int = 0
    ) -> "SequenceNetwork":
        """Initialise a network that predicts `failure_rate` for every sequence."""
        n_weights = sum(map(math.prod, _parameter_shapes(len(tokens))))
        network = cls(
            np.sort(tokens), np.random.default_rng(seed).normal(0.0, 0.2, n_weights)
        )
        *_, output_weights, intercept = network._layers()
        output_weights[:] = 0.0
        intercept[:] = math.log(failure_rate / (1 - failure_rate))
        return network

    def save(self, spark: SparkSession, path: str) -> None:
        Files(spark).write_json(
            path, {"tokens": self.tokens.tolist(), "weights": self.weights.tolist()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SequenceNetwork":
        return cls(
            **{
                name: np.array(values)
                for name, values in Files(spark).read_json(path).items()
            }
        )

    def score(self, sequences: DataFrame) -> DataFrame:
        """Return `id, response, score` for every sequence."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _iter_minibatches(batches):
                yield batch.select(["id", "response"]).append_column(
                    "score", pa.array(self.evaluate(batch)[0])
                )

        inputs = sequences.select("id", "response", *SEQUENCE_ARRAYS)
        return inputs.mapInArrow(score_batches, "id bigint, response int, score double")

    def after_round(
        self, shards: GroupedData, learning_rate: float
    ) -> "SequenceNetwork":
        """Train a copy of this network on each shard and return their average, weighted by row count."""

        def train_shard(shard: pa.Table) -> pa.Table:
            replica = replace(self, weights=self.weights.copy())
            first_moment, second_moment = np.zeros((2, len(self.weights)))
            for step, batch in enumerate(
                _iter_minibatches(shard.sort_by("place").combine_chunks().to_batches()),
                1,
            ):
                _, gradient = replica.evaluate(batch, learn=True)
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
                )
                replica.weights[:] -= learning_rate * (
                    update + WEIGHT_DECAY * np.append(replica.weights[:-1], 0.0)
                )
            return pa.table({"rows": [len(shard)], "weights": [replica.weights]})

        # Cast to decimal so that the sum doesn't depend on aggregation order.
        weighted_value = (F.col("rows") * F.col("col")).cast("decimal(28, 15)")
        averages = (
            shards.applyInArrow(train_shard, "rows bigint, weights array<double>")
            .select("rows", F.posexplode("weights"))
            .groupBy("pos")
            .agg(F.sum(weighted_value).cast("double") / F.sum("rows"))
        )
        return replace(
            self, weights=np.array([weight for _, weight in sorted(averages.collect())])
        )

    def evaluate(
        self, batch: pa.RecordBatch, learn: bool = False
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each row's failure probability and, if `learn` is set, the gradient of the mean log loss."""
        embedding, kernel, bias, output_weights, intercept = self._layers()
        tokens, minutes, hours, mask = (
            to_matrix(batch.column(name)) for name in SEQUENCE_ARRAYS
        )
        mask = mask == 1
        mask[:, 1:] &= (tokens[:, 1:] != tokens[:, :-1]) | (minutes[:, 1:] > 0)
        row_indices, positions = np.nonzero(mask)
        lengths = mask.sum(axis=1)[:, None]
        offsets = np.cumsum(lengths) - lengths[:, 0]

        token_indices = self._codes(tokens[mask])
        time_features = _encode_time_features(minutes[mask], hours[mask])
        events = embedding[token_indices] + time_features @ embedding[-3:]
        lag_masks = [(positions >= lag)[:, None] for lag in range(KERNEL_SIZE)]
        windows = np.hstack(
            [
                np.roll(events, lag, axis=0) * lag_masks[lag]
                for lag in range(KERNEL_SIZE)
            ]
        )
        hidden = np.maximum(windows @ kernel + bias, 0.0)
        max_pooled = np.maximum.reduceat(hidden, offsets)
        pooled = np.hstack([max_pooled, np.add.reduceat(hidden, offsets) / lengths])
        probabilities = 0.5 + 0.5 * np.tanh((pooled @ output_weights + intercept) / 2)
        if not learn:
            return probabilities, None

        grad_logits = (probabilities - batch.column("response").to_numpy()) / len(
            probabilities
        )
        grad_max, grad_mean = np.hsplit(np.outer(grad_logits, output_weights), 2)
        is_max = (hidden == max_pooled[row_indices]).astype(np.float64)
        grad_hidden_max = (
            is_max * (grad_max / np.add.reduceat(is_max, offsets))[row_indices]
        )
        grad_hidden = (grad_hidden_max + (grad_mean / lengths)[row_indices]) * (
            hidden > 0
        )
        grad_windows = np.hsplit(grad_hidden @ kernel.T, KERNEL_SIZE)
        grad_events = sum(
            np.roll(grad_windows[lag] * lag_masks[lag], -lag, axis=0)
            for lag in range(KERNEL_SIZE)
        )
        grad_embedding = np.zeros_like(embedding)
        np.add.at(grad_embedding, token_indices, grad_events)
        grad_embedding[-3:] = time_features.T @ grad_events
        grads = [
            grad_embedding,
            windows.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(),
        ]
        return probabilities, np.concatenate([np.ravel(grad) for grad in grads])

    def _codes(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(
            np.isin(tokens, self.tokens),
            np.searchsorted(self.tokens, tokens),
            len(self.tokens),
        )

    def _layers(self) -> list[np.ndarray]:
        shapes = _parameter_shapes(len(self.tokens))
        flat_params = np.split(
            self.weights, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return [
            param.reshape(shape)
            for param, shape in zip(flat_params, shapes, strict=True)
        ]


def train(
    sequences: DataFrame,
    rounds: int = TRAINING_ROUNDS,
    shard_rows: int = 2000,
    learning_rate: float = 0.03,
) -> SequenceNetwork:
    """Train on the labelled sequences that aren't held out, with an embedding for every station they contain.

    Each round is one epoch followed by model averaging. Shards have about `shard_rows` rows: larger shards
    make more progress between averaging steps, while smaller shards increase parallelism.
    """
    train_df = sequences.filter(is_labelled() & ~is_held_out())
    n_examples, n_failures = train_df.agg(F.count("*"), F.sum("response")).first()
    if not n_examples:
        return SequenceNetwork.untrained([], failure_rate=0.5)
    stations = train_df.select(
        F.explode(F.array_distinct(F.slice("tokens", 1, F.col("length"))))
    ).distinct()
    network = SequenceNetwork.untrained(
        [token for (token,) in stations.collect()],
        (n_failures + 0.5) / (n_examples + 1),
    )

    n_shards = math.ceil(n_examples / shard_rows)
    examples = train_df.select(
        "response", *SEQUENCE_ARRAYS, F.xxhash64("id").alias("place")
    )
    examples = examples.withColumn(
        "shard", F.pmod("place", F.lit(n_shards)).cast("int")
    )
    for _ in range(rounds):
        network = network.after_round(
            examples.repartitionById(n_shards, "shard").groupBy("shard"), learning_rate
        )
    return network


def train_and_score(
    sequences: DataFrame, folder: str, rounds: int = TRAINING_ROUNDS
) -> DataFrame:
    """Train and save a network, then score all sequences with it. Return `id, response, score, held_out`."""
    spark = sequences.sparkSession
    path = join(folder, "network.json")
    sequences = materialize(
        sequences.select("id", "response", "length", *SEQUENCE_ARRAYS)
    )
    train(sequences, rounds).save(spark, path)
    scored_df = (
        SequenceNetwork.load(spark, path)
        .score(sequences)
        .withColumn("held_out", is_held_out())
    )
    scores = PARQUET.write(scored_df, join(folder, "scores"))
    report(
        spark, folder, "held_out", compute_ranking_metrics(scores.filter("held_out"))
    )
    return scores


def _encode_time_features(minutes: np.ndarray, hours: np.ndarray) -> np.ndarray:
    angle = hours * (2 * np.pi / 24)
    return np.column_stack(
        [np.log1p(minutes) / 8, np.sin(angle) / 2, np.cos(angle) / 2]
    )


def _parameter_shapes(n_tokens: int) -> list[tuple[int, ...]]:
    """Return the shapes of the embedding, convolution kernel, convolution bias, output weights and intercept.

    The embedding has one row per token, one for out-of-vocabulary tokens and three for the time features.
    """
    return [
        (n_tokens + 4, EMBEDDING_DIM),
        (KERNEL_SIZE * EMBEDDING_DIM, NUM_CHANNELS),
        (NUM_CHANNELS,),
        (2 * NUM_CHANNELS,),
        (1,),
    ]


def _iter_minibatches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, MINIBATCH_SIZE):
            yield batch.slice(start, MINIBATCH_SIZE)
