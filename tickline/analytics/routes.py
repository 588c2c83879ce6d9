"""Product route analytics: cycle times, deviations from the most common route, and frequent patterns."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.clock import PLANT_CLOCK, Clock
from tickline.functions.expressions import constant_array, div
from tickline.functions.stations import path_id, format_route, token
from tickline.operators.events import first_ticks, get_product_readings
from tickline.operators.feed import get_route_steps
from tickline.operators.packing import (
    WIDE_MAX_LENGTH,
    build_heads_from_dates,
    reading_tokens,
    tick_gaps,
)
from tickline.operators.subsequences import condense_routes, mine_frequent_subsequences
from tickline.sources.workspace import materialize

CHUNK_TOKENS = 4096

_MERGE_GROUPS = 512

# Start of the CJK Unicode block: about 20,000 consecutive characters, enough for one per station.
_BASE_CODE_POINT = 0x4E00


def compute_cycle_times(date: DataFrame, clock: Clock = PLANT_CLOCK) -> DataFrame:
    """Compute each product's entry, exit, cycle time, longest gap, station count and sequence of lines."""
    ticks = F.col("readings.tick")
    lines = F.col("readings.line")
    first = F.element_at("readings", 1)
    last = F.element_at("readings", -1)
    station_keys = F.zip_with(
        lines,
        "readings.station",
        lambda line, station: F.shiftleft(line.cast("long"), 32) + station,
    )
    line_changes = F.zip_with(
        lines,
        F.array_prepend(lines, None),
        lambda line, prev_line: F.nullif(line, prev_line),
    )
    return get_product_readings(date).select(
        "id",
        first["tick"].alias("first_tick"),
        last["tick"].alias("last_tick"),
        token(first["line"], first["station"]).alias("entry_token"),
        token(last["line"], last["station"]).alias("exit_token"),
        clock.minutes(last["tick"] - first["tick"]).alias("cycle_min"),
        clock.minutes(F.array_max(tick_gaps(ticks))).alias("longest_gap_min"),
        F.size(F.array_distinct(station_keys)).alias("n_stations"),
        F.array_compact(line_changes).alias("line_route"),
    )


def route_deviation(date: DataFrame) -> DataFrame:
    """Compute each product's edit distance from its line's most common route, with skipped and extra stations.

    A route lists a product's tokens in order of first visit.
    """
    products, stations = first_ticks(date)
    stops = F.arrays_zip(
        F.col("first_ticks").alias("tick"),
        constant_array((s.token for s in stations), "int").alias("token"),
        constant_array((s.line for s in stations), "int").alias("line"),
    )
    routes = (
        products.filter(F.array_max("first_ticks").isNotNull())
        .select(
            "id",
            F.sort_array(F.filter(stops, lambda stop: stop["tick"].isNotNull())).alias(
                "stops"
            ),
        )
        .select(
            "id",
            F.array_min("stops.line").alias("line_key"),
            F.array_distinct("stops.token").alias("route"),
        )
    )
    most_common_routes = (
        routes.groupBy("line_key", "route")
        .agg((-F.count("*")).alias("rarity"))
        .groupBy("line_key")
        .agg(F.min(F.struct("rarity", "route"))["route"].alias("usual"))
    )
    token_to_char = F.map_from_arrays(
        constant_array(tokens := sorted({s.token for s in stations}), "int"),
        constant_array(
            (chr(_BASE_CODE_POINT + index) for index in range(len(tokens))), "string"
        ),
    )

    def encode_route(route_column: str) -> Column:
        """Encode a route as one character per token, so that Spark's `levenshtein` can compare routes."""
        return F.array_join(
            F.transform(route_column, lambda stop: token_to_char[stop]), ""
        )

    # Safe to broadcast: there is one row per line, and the lines come from the column names.
    return routes.join(F.broadcast(most_common_routes), "line_key", "left").select(
        "id",
        "line_key",
        "route",
        F.levenshtein(encode_route("route"), encode_route("usual")).alias("edits"),
        F.sort_array(F.array_except("usual", "route")).alias("skipped"),
        F.sort_array(F.array_except("route", "usual")).alias("extra"),
    )


def compute_product_paths(
    date: DataFrame, max_length: int = WIDE_MAX_LENGTH
) -> DataFrame:
    """Return `id, path_id, length` as in the packed sequences, without building their arrays."""
    heads = build_heads_from_dates(date, max_length)
    return heads.select(
        "id",
        path_id(reading_tokens("head")).alias("path_id"),
        F.size("head").alias("length"),
    )


def find_frequent_paths(date: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every path taken by at least `min_share` of the products, and none with less than half that share.

    A fixed-size frequent-items sketch avoids counting every rare path. Its count error is less than
    a fifth of `min_share`. The per-task sketches are merged in two levels.
    """
    max_items_tracked = math.ceil(20 / min_share)
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})")
    top_paths = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return (
        compute_product_paths(date)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(path_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("products"),
        )
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("products").alias("all_products"))
        .select(F.inline(top_paths).alias("path_id", "products"), "all_products")
        .filter(F.col("products") >= 0.75 * min_share * F.col("all_products"))
    )


def mine_route_patterns(
    feed: DataFrame,
    min_support: Fraction = Fraction(3, 10),
    piece_tokens: int = CHUNK_TOKENS,
) -> DataFrame:
    """Mine the station subsequences (any length, gaps allowed) that at least `min_support` of the products follow.

    Routes are never truncated. They are collected in chunks, and a route that exceeds one chunk is replaced
    by a condensed route that contains the same patterns.
    """
    ordered_tokens = F.sort_array(F.collect_list(F.struct("move_no", "to_token")))[
        "to_token"
    ]
    chunks = materialize(
        get_route_steps(feed)
        .groupBy("id", div(F.col("move_no"), piece_tokens).alias("piece"))
        .agg(ordered_tokens.alias("route"))
    )
    # Safe to collect: there are fewer than sqrt(2 * number of moves) distinct lengths.
    length_counts = (
        chunks.groupBy("id")
        .agg(F.sum(F.size("route")).alias("length"))
        .groupBy("length")
        .count()
        .collect()
    )
    n_products = sum(count for _, count in length_counts)
    min_count = math.ceil(min_support * n_products)

    routes = chunks.select("id", "route")
    if any(length > piece_tokens for length, _ in length_counts):
        long_route_ids = chunks.filter("piece = 1").select("id")
        condensed = condense_routes(
            chunks.join(long_route_ids, "id", "semi"),
            _max_pattern_length(length_counts, min_count),
        )
        routes = routes.join(long_route_ids, "id", "anti").unionByName(condensed)

    route_counts = routes.groupBy("route").agg(F.count("*").alias("products"))
    return mine_frequent_subsequences(route_counts, ["products"], min_count).select(
        format_route(F.col("pattern")).alias("pattern"),
        F.size("pattern").alias("n_tokens"),
        "products",
        F.try_divide("products", F.lit(n_products)).alias("support"),
    )


def _max_pattern_length(length_counts: list[tuple[int, int]], min_count: int) -> int:
    """Return the greatest length reached by at least `min_count` routes, an upper bound for any frequent pattern."""
    for length, count in sorted(length_counts, reverse=True):
        min_count -= count
        if min_count <= 0:
            return length
    return 0
