"""Mine frequent subsequences of weighted routes by prefix projection (Pei et al., "PrefixSpan", 2001).

Spark ML's miners require one row per product. This implementation mines each route once, regardless of how
many products share it, and also sums additional weights such as the number of labelled products.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.expressions import div
from tickline.sources.workspace import IterativeMaterializer, materialize

TOKENS_PER_TASK = 2_000_000
PIECES_PER_MERGE = 256


def mine_frequent_subsequences(
    routes_df: DataFrame,
    weight_cols: Sequence[str],
    min_support: int,
    max_task_tokens: int = TOKENS_PER_TASK,
) -> DataFrame:
    """Return every token `pattern` (gaps allowed) whose weighted support is at least `min_support`.

    `routes_df` has a `route` array and integer weight columns. The result sums each weight over the routes
    containing the pattern, and the first weight defines support. Each pass over the projected suffixes extends
    the patterns by one token. Once a pattern's suffixes total at most `max_task_tokens` tokens, a single task
    mines all its extensions locally.
    """
    min_support = max(min_support, 1)
    weight_sums = [F.sum(name).alias(name) for name in weight_cols]
    output_schema = ", ".join(
        ["pattern array<int>", *(f"{name} bigint" for name in weight_cols)]
    )

    def mine_group(group_pdf: pd.DataFrame) -> pd.DataFrame:
        pattern = group_pdf["pattern"].iloc[0].tolist()
        suffixes = group_pdf["rest"].tolist()
        extensions = _mine_extensions(
            pattern, suffixes, group_pdf[list(weight_cols)].to_numpy(), min_support
        )
        return pd.DataFrame(extensions, columns=["pattern", *weight_cols])

    result_dfs = []
    materializer = IterativeMaterializer()
    frontier_df = routes_df.select(
        F.array().cast("array<int>").alias("pattern"),
        F.col("route").alias("rest"),
        *weight_cols,
    )
    while True:
        suffixes_df = materializer.store(
            _grow(frontier_df, weight_cols).groupBy("pattern", "rest").agg(*weight_sums)
        )
        totals_df = suffixes_df.groupBy("pattern").agg(
            *weight_sums, (F.sum(F.size("rest") + 1) <= max_task_tokens).alias("fits")
        )
        frequent_df = materialize(totals_df.where(F.col(weight_cols[0]) >= min_support))
        small_groups_df = frequent_df.where("fits")
        large_groups_df = frequent_df.where("NOT fits")
        # Mining is CPU-intensive for its input size, so repartition explicitly to stop AQE from coalescing partitions.
        num_partitions = routes_df.sparkSession.sparkContext.defaultParallelism
        grouped = (
            suffixes_df.join(small_groups_df, "pattern", "semi")
            .repartition(num_partitions, "pattern")
            .groupBy("pattern")
        )
        result_dfs += [
            frequent_df.drop("fits"),
            materialize(grouped.applyInPandas(mine_group, output_schema)),
        ]
        if large_groups_df.isEmpty():
            materializer.free()
            return reduce(DataFrame.unionByName, result_dfs)
        frontier_df = suffixes_df.join(large_groups_df, "pattern", "semi")


def _grow(suffixes_df: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Extend each pattern by each distinct token in its suffix, keeping the suffix after that token's first occurrence."""
    next_suffix = F.slice(
        "rest", F.array_position("rest", F.col("token")).cast("int") + 1, F.size("rest")
    )
    return suffixes_df.withColumn("token", F.explode(F.array_distinct("rest"))).select(
        F.array_append("pattern", F.col("token")).alias("pattern"),
        next_suffix.alias("rest"),
        *weight_cols,
    )


def _mine_extensions(
    pattern: list[int],
    suffixes: list[np.ndarray],
    weights: np.ndarray,
    min_support: int,
) -> Iterator[tuple]:
    """Yield all frequent extensions of a pattern by depth-first search over its concatenated suffixes."""
    tokens = np.concatenate(suffixes)
    lengths = [len(suffix) for suffix in suffixes]
    ends = np.cumsum(lengths)
    # Append a sentinel position past the end of all suffixes to represent "not found".
    positions = {
        token: np.append(np.flatnonzero(tokens == token), len(tokens))
        for token in np.unique(tokens).tolist()
    }

    stack = [(pattern, np.arange(len(suffixes)), ends - lengths, list(positions))]
    while stack:
        prefix, row_indices, starts, candidates = stack.pop()
        projections = {}
        for token in candidates:
            next_positions = positions[token][np.searchsorted(positions[token], starts)]
            match_mask = next_positions < ends[row_indices]
            totals = weights[row_indices[match_mask]].sum(axis=0)
            if totals[0] >= min_support:
                projections[token] = (
                    row_indices[match_mask],
                    next_positions[match_mask] + 1,
                )
                yield ([*prefix, token], *totals)
        # Apriori pruning: a token that is infrequent after a prefix is also infrequent after any extension of it.
        stack += [
            ([*prefix, token], *projection, list(projections))
            for token, projection in projections.items()
        ]


def condense_routes(
    pieces_df: DataFrame,
    max_pattern_length: int,
    pieces_per_merge: int = PIECES_PER_MERGE,
) -> DataFrame:
    """Reduce `id, piece, route` rows (pieces numbered consecutively from 0) to one pruned `route` per id.

    The pruned route contains exactly the same patterns of up to `max_pattern_length` tokens as the full route.
    This also holds for each piece, so pieces are pruned in parallel and merged by tree reduction.
    """

    @F.pandas_udf("array<int>")
    def prune_route_udf(routes: pd.Series) -> pd.Series:
        return routes.map(lambda route: prune_route(route.tolist(), max_pattern_length))

    (max_piece_index,) = pieces_df.agg(F.max("piece")).first()
    while max_piece_index:
        pieces_df = (
            pieces_df.withColumn("route", prune_route_udf("route"))
            .groupBy("id", div(F.col("piece"), pieces_per_merge).alias("merged"))
            .agg(
                F.flatten(
                    F.sort_array(F.collect_list(F.struct("piece", "route")))["route"]
                ).alias("route")
            )
            .withColumnRenamed("merged", "piece")
        )
        max_piece_index //= pieces_per_merge
    return pieces_df.select("id", prune_route_udf("route").alias("route"))


def prune_route(route: Sequence[int], max_pattern_length: int) -> list[int]:
    """Keep only the positions that end the earliest match of some pattern of up to `max_pattern_length` tokens.

    `min_lengths[t]` is the length of the shortest pattern whose earliest match would end at the next `t`
    (Fleischer and Kufleitner, "Testing Simon's congruence", 2018).
    """
    pruned_route: list[int] = []
    min_lengths: dict[int, int] = {}
    for token in route:
        length = min_lengths.get(token, 1)
        if length <= max_pattern_length:
            pruned_route.append(token)
            min_lengths = {
                t: min(prev_length, length + 1)
                for t, prev_length in min_lengths.items()
            } | {token: length + 1}
    return pruned_route
