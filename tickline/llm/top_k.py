"""Exact top-k maximum inner product search, with a ball tree per shard.

Candidates are hash-partitioned into shards by id and queries into blocks, so a task holds one shard and one block
regardless of table size. Each query searches its home shard first, then a growing number of other shards in each round.
Results are merged between rounds, and the query's kth score becomes the pruning threshold for the remaining shards.
They return only candidates that beat it, so a round yields a small multiple of k rows per query, not k per shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.ball_tree import SENTINEL_ID, SENTINEL_SCORE, BallTree, TopKCandidates
from tickline.llm.text import column
from tickline.parallel import shuffle_partitions, compute_task_count
from tickline.sources.tables import create_small_dataframe
from tickline.sources.workspace import IterativeMaterializer, materialize_all

_HITS_SCHEMA = "query_id long, id long, score long"
_ROUND_GROWTH_FACTOR = 8


def quantize(vector: Column | str, scale: float = 64) -> Column:
    """Return `floor(scale * x)` per component, or null if the vector is null or has a null or non-finite component."""
    doubles = column(vector).cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    rows_per_shard: int = 65_536,
    rows_per_block: int = 8_192,
) -> DataFrame:
    """Return `query_id, rank, id, score` for each query's k highest-scoring candidates, or all if there are fewer.

    Both tables have an integer `id` and an integer array `vector`. Ties are broken by the smaller id, and self-matches
    on id are excluded. Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries, candidates = materialize_all(
        _deduplicate_vectors(queries), _deduplicate_vectors(candidates)
    )
    num_shards = compute_task_count(
        spark, candidates.count(), min(1024, rows_per_shard), rows_per_shard
    )
    num_queries = queries.count()
    home_shard = F.pmod(F.xxhash64("id"), F.lit(num_shards))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    top_k = create_small_dataframe(spark, [], f"{_HITS_SCHEMA}, rank int")
    materializer = IterativeMaterializer()
    for start, end in _shard_offset_ranges(num_shards):
        num_blocks = max(
            math.ceil(num_queries * (end - start) / num_shards / rows_per_block), 1
        )
        thresholds = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor_score", "id AS floor_id"
        )
        query_cells = (
            queries.join(thresholds, "id", "left")
            .withColumn("step", F.explode(F.sequence(F.lit(start), F.lit(end - 1))))
            .withColumn(
                "cell",
                (home_shard + F.col("step")) % num_shards * num_blocks
                + F.pmod(F.hash("id"), F.lit(num_blocks)),
            )
        )
        candidate_cells = candidates.withColumn(
            "cell",
            F.explode(
                F.sequence(home_shard * num_blocks, (home_shard + 1) * num_blocks - 1)
            ),
        )
        # Cells are small but compute-heavy, so fix the partition count to prevent AQE from coalescing partitions.
        left, right = (
            df.repartition(shuffle_partitions(spark), "cell").groupBy("cell")
            for df in (query_cells, candidate_cells)
        )
        hits = top_k.drop("rank").unionByName(
            left.cogroup(right).applyInArrow(search_cell, _HITS_SCHEMA)
        )
        top_k = materializer.store(
            hits.withColumn("rank", F.row_number().over(rank_window)).filter(
                F.col("rank") <= k
            )
        )
    return top_k.select("query_id", "rank", "id", "score")


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(F.col("id").cast("long"), F.col("vector").cast("array<long>"))
    valid_df = typed_df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _shard_offset_ranges(num_shards: int) -> Iterator[tuple[int, int]]:
    """Yield each round's half-open range of offsets from the home shard."""
    start, end = 0, 1
    while start < num_shards:
        yield start, min(end, num_shards)
        start, end = end, end * _ROUND_GROWTH_FACTOR


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_ids = block["id"].to_numpy()
    threshold_scores = block["floor_score"].fill_null(SENTINEL_SCORE).to_numpy()
    threshold_ids = block["floor_id"].fill_null(SENTINEL_ID).to_numpy()
    top_k = TopKCandidates(k, threshold_scores, threshold_ids)
    if len(block) and len(shard):
        queries, vectors = _to_padded_matrices(
            block["vector"].combine_chunks(), shard["vector"].combine_chunks()
        )
        BallTree(shard["id"].to_numpy(), vectors).search(query_ids, queries, top_k)
    is_hit = (top_k.scores != threshold_scores[:, None]) | (
        top_k.ids != threshold_ids[:, None]
    )
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(is_hit)[0]],
            "id": top_k.ids[is_hit],
            "score": top_k.scores[is_hit],
        }
    )


def _to_padded_matrices(*columns: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield each vector column as a matrix, zero-padded to a common width."""
    lengths_by_column = [vectors.value_lengths().to_numpy() for vectors in columns]
    width = max(lengths.max() for lengths in lengths_by_column)
    for vectors, vector_lengths in zip(columns, lengths_by_column, strict=True):
        matrix = np.zeros((len(vectors), width), np.int64)
        matrix[np.arange(width) < vector_lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        yield matrix
