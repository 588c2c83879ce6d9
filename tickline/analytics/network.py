"""Graph analytics for the plant: stations are nodes, and an edge aggregates all moves from one to another.

Aggregating the feed into edges is the expensive step. The graph algorithms then run as iterative self-joins that
double the path length covered in each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.clock import PLANT_CLOCK, Clock
from tickline.operators.feed import get_station_arrivals
from tickline.sources.workspace import IterativeMaterializer, materialize

# Iterate until the probability that a random walk has not yet exited is below floating-point precision.
_CONVERGENCE_TOLERANCE = 1e-16


def build_station_edges(feed: DataFrame, clock: Clock = PLANT_CLOCK) -> DataFrame:
    """Build the edge list `from_token, to_token, moves, minutes` (total). A null `from_token` marks plant entries."""
    return materialize(
        get_station_arrivals(feed)
        .filter(~F.col("to_token").eqNullSafe(F.col("from_token")))
        .groupBy("from_token", "to_token")
        .agg(
            F.count("*").alias("moves"),
            F.sum(clock.minutes(F.col("ticks"))).alias("minutes"),
        )
    )


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum `hops` and `fastest_min` (using mean move times) for every reachable station pair."""
    weighted_edges = edges.filter(F.col("from_token").isNotNull()).select(
        "from_token",
        "to_token",
        F.lit(1).alias("hops"),
        (F.col("minutes") / F.col("moves")).alias("fastest_min"),
    )
    return _all_pairs_shortest_paths(weighted_edges)


def estimate_remaining_travel(edges: DataFrame) -> DataFrame:
    """Estimate the moves and minutes remaining after each station from observed transitions, including rework loops.

    Every arrival at a station has exactly one departure: a move, or an exit if the product has no further events.
    """
    arrivals = edges.groupBy(F.col("to_token").alias("token")).agg(
        F.sum("moves").alias("departures")
    )
    outgoing_edges = edges.withColumnRenamed("from_token", "token")
    transitions = arrivals.join(outgoing_edges, "token", "left").fillna(
        0, ["moves", "minutes"]
    )
    station_stats = transitions.groupBy("token", "departures").agg(
        ((F.col("departures") - F.sum("moves")) / F.col("departures")).alias(
            "exit_rate"
        ),
        (F.sum("moves") / F.col("departures")).alias("expected_moves"),
        (F.sum("minutes") / F.col("departures")).alias("expected_min"),
    )
    transition_probs = transitions.filter("moves > 0").selectExpr(
        "token", "to_token", "moves / departures AS chance"
    )
    return _compute_expected_walk_totals(station_stats, transition_probs)


def _all_pairs_shortest_paths(weighted_edges: DataFrame) -> DataFrame:
    cost_columns = ["hops", "fastest_min"]
    paths = weighted_edges
    materializer = IterativeMaterializer()
    while True:
        first = paths.alias("first")
        second = paths.alias("second")
        extended_paths = first.join(
            second, F.col("first.to_token") == F.col("second.from_token")
        ).select(
            "first.from_token",
            "second.to_token",
            *(F.col(f"first.{c}") + F.col(f"second.{c}") for c in cost_columns),
        )
        candidates = paths.withColumn("known", F.lit(True)).union(
            extended_paths.withColumn("known", F.lit(False))
        )
        prev_hops, prev_minutes = (
            F.min(F.when(F.col("known"), F.col(cost))) for cost in cost_columns
        )
        # The tolerance keeps rounding error from a different summation order from counting as an improvement.
        has_converged = prev_hops.eqNullSafe(F.min("hops")) & (
            F.min("fastest_min") >= prev_minutes * (1 - 1e-12)
        )
        best_paths = materializer.store(
            candidates.filter("from_token <> to_token")
            .groupBy("from_token", "to_token")
            .agg(
                *(F.min(cost).alias(cost) for cost in cost_columns),
                has_converged.alias("settled"),
            )
        )
        paths = best_paths.drop("settled")
        if best_paths.filter("NOT settled").isEmpty():
            return paths


def _compute_expected_walk_totals(
    station_stats: DataFrame, transition_probs: DataFrame
) -> DataFrame:
    """Update the k-step expected totals and k-step transition probabilities, doubling k until convergence."""
    expected_columns = ["expected_moves", "expected_min"]
    stats_materializer = IterativeMaterializer()
    probs_materializer = IterativeMaterializer()
    while not transition_probs.filter(
        F.col("chance") > _CONVERGENCE_TOLERANCE
    ).isEmpty():
        increments = (
            transition_probs.join(
                station_stats.withColumnRenamed("token", "to_token"), "to_token"
            )
            .groupBy("token")
            .agg(
                F.struct(
                    *(
                        F.sum(F.col("chance") * F.col(name)).alias(name)
                        for name in expected_columns
                    )
                ).alias("later")
            )
        )
        updated_totals = {
            name: F.col(name) + F.coalesce(f"later.{name}", F.lit(0.0))
            for name in expected_columns
        }
        station_stats = stats_materializer.store(
            station_stats.join(increments, "token", "left")
            .withColumns(updated_totals)
            .drop("later")
        )
        transition_probs = probs_materializer.store(
            transition_probs.toDF("token", "via", "first")
            .join(transition_probs.toDF("via", "to_token", "second"), "via")
            .groupBy("token", "to_token")
            .agg(F.sum(F.col("first") * F.col("second")).alias("chance"))
        )
    return station_stats
