"""Near-duplicate detection using SimHash fingerprints and a meet-in-the-middle Hamming distance search.

Two fingerprints are within Hamming distance r if and only if their Hamming balls of radius r/2 intersect. Each distinct
fingerprint therefore emits all its variants within half the radius, the variants are shuffled to co-locate equal
values, and colliding fingerprints are verified and connected by an edge.

There are 2,081 variants at radius 4, so they are shuffled in bundles. A variant's bucket is the XOR of its b-bit
chunks. Flipping a fingerprint bit flips one bucket bit, so all variants fall into a few dozen buckets. One bundle row
represents all of a fingerprint's variants in a bucket, and is expanded after the shuffle.

A large cluster of near-duplicates skews a few buckets. Their bundles are exploded before the shuffle and salted by
variant hash. A variant has at most 2,081 source fingerprints, so the load per task does not grow with the cluster.
"""

import math
from functools import reduce
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.expressions import constant_array
from tickline.llm.text import map_texts, lengths_to_offsets
from tickline.operators.components import connected_components
from tickline.operators.joins import join_aggregate
from tickline.parallel import shuffle_partitions
from tickline.sources.workspace import materialize

_SEED = 42
_ROW_KEY_TYPE = "struct<no_id: boolean, doc_id: long, text_hash: long>"
_SHINGLE_BATCH_SIZE = 1 << 15

# A bucket is salted once its variant count exceeds the target by this factor.
SKEW_FACTOR = 2


class HalfBall(NamedTuple):
    """XOR masks that generate a fingerprint's variants, bundled for bucket keys of `width` bits.

    Bundle i contains `sizes[i]` masks starting at `firsts[i]`. Each leading bundle contains all masks that XOR the
    bucket key with `moves[i]`. These are followed by one singleton bundle per mask.
    """

    width: int
    masks: np.ndarray
    moves: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def plan(
        cls, max_distance: int, num_fingerprints: int, variants_per_bucket: int
    ) -> "HalfBall":
        flips = (
            bits
            for count in range(math.ceil(max_distance / 2) + 1)
            for bits in combinations(range(64), count)
        )
        masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)
        width = max(
            math.ceil(
                math.log2(max(num_fingerprints, 1) * len(masks) / variants_per_bucket)
            ),
            1,
        )
        xor_folded = reduce(
            np.bitwise_xor, (masks >> np.uint64(shift) for shift in range(0, 64, width))
        )
        mask_deltas = xor_folded.view(np.int64) & ((1 << width) - 1)
        bucket_deltas, sizes = np.unique(mask_deltas, return_counts=True)
        starts = np.concatenate([lengths_to_offsets(sizes)[:-1], np.arange(len(masks))])
        sizes = np.concatenate([sizes, np.ones(len(masks), np.int64)])
        return cls(
            width,
            masks[np.argsort(mask_deltas, kind="stable")],
            bucket_deltas,
            starts,
            sizes,
        )

    def masks_of(self, bundle_ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[bundle_ids]
        return self.masks[
            np.arange(sizes.sum())
            + np.repeat(self.firsts[bundle_ids] - lengths_to_offsets(sizes)[:-1], sizes)
        ]


def fingerprint(text: Column | str, shingle_size: int = 4) -> Column:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than `shingle_size` words forms one
    shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        simhash_bits = [
            _compute_simhash_bits(raw, shingle_size)
            for raw in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.packbits(simhash_bits, axis=1).view(np.int64).ravel())

    return map_texts(text, compute_fingerprints, "long")


def group_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for each input row of `doc_id, text`.

    Fingerprints share an edge if they differ in at most `max_distance` bits. `component_id` is the smallest id in the
    connected component. Rows with a null id form edges like any other row but never supply the component id.
    """
    clustered = _with_component_roots(
        docs.select("doc_id", fingerprint("text", shingle_size).alias("fingerprint")),
        max_distance,
    )
    component_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return join_aggregate(clustered, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row per `group_near_duplicates` component, choosing the smallest id."""
    # Cast the key to its stored type. Otherwise the join would add a cast and reshuffle the texts.
    row_key = (
        F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
        .cast(_ROW_KEY_TYPE)
        .alias("identity")
    )
    clustered = _with_component_roots(
        docs.select(row_key, fingerprint("text", shingle_size).alias("fingerprint")),
        max_distance,
    )
    canonical_keys = clustered.groupBy("root").agg(F.min("identity").alias("identity"))
    # Spark also applies the window group limit before the shuffle, so exact duplicates can't cause skew.
    dedup_window = Window.partitionBy("identity").orderBy(
        F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )
    ranked = docs.select(row_key, F.struct("*").alias("row")).withColumn(
        "copy", F.row_number().over(dedup_window)
    )
    return (
        ranked.filter("copy = 1")
        .join(canonical_keys, "identity", "semi")
        .select("row.*")
    )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, variants_per_bucket: int = 1 << 20
) -> DataFrame:
    """Return edges `a, b` between distinct fingerprints, with the same connectivity as all pairs within `max_distance`.

    The bucket count scales with the fingerprint count, and each bucket emits a spanning forest rather than all pairs.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "The distance must be from 0 to 6 bits; beyond that a ball has too many points"
        )
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    ball = HalfBall.plan(
        max_distance, distinct_fingerprints.count(), variants_per_bucket
    )

    def build_bucket_edges(bucket: pa.Table) -> pa.Table:
        nodes, node_indices = np.unique(
            bucket["fingerprint"].to_numpy(), return_inverse=True
        )
        bundle_ids = bucket["bundle"].to_numpy()
        source_indices = np.repeat(node_indices, ball.sizes[bundle_ids])
        pairs = _find_collision_pairs(
            nodes.view(np.uint64),
            source_indices,
            ball.masks_of(bundle_ids),
            max_distance,
        )
        roots = _find_component_roots(len(nodes), *pairs)
        is_non_root = roots != np.arange(len(nodes))
        return pa.table({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})

    bundles = bucket_variants(distinct_fingerprints, ball, variants_per_bucket)
    # Bundles are small but compute-heavy, so fix the partition count to prevent AQE from coalescing partitions.
    buckets = bundles.repartition(
        shuffle_partitions(distinct_fingerprints.sparkSession), "bucket"
    ).groupBy("bucket")
    return buckets.applyInArrow(build_bucket_edges, "a long, b long")


def bucket_variants(
    distinct_fingerprints: DataFrame, ball: HalfBall, variants_per_bucket: int
) -> DataFrame:
    """Return `fingerprint, bundle, bucket` rows covering all variants, with equal variants in the same bucket."""
    bundle = F.col("bundle")
    num_salts = F.col("parts")

    def lookup(values: np.ndarray, index: Column) -> Column:
        return F.get(constant_array(values.view(np.int64).tolist(), "bigint"), index)

    def explode_buckets(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "*",
            F.posexplode(constant_array(ball.moves.tolist(), "bigint")).alias(
                "bundle", "move"
            ),
        )
        return exploded.withColumn("bucket", F.col("home").bitwiseXOR(F.col("move")))

    chunks = (
        F.shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, ball.width)
    )
    base_buckets = distinct_fingerprints.withColumn(
        "home",
        reduce(lambda a, b: a.bitwiseXOR(b), chunks).bitwiseAND((1 << ball.width) - 1),
    )
    load_factor = (
        F.sum(F.col("count") * lookup(ball.sizes, bundle)) / variants_per_bucket
    )
    bucket_loads = (
        explode_buckets(base_buckets.groupBy("home").count())
        .groupBy("bucket")
        .agg(F.ceil(load_factor).alias("parts"))
    )
    skewed_buckets = materialize(bucket_loads.filter(num_salts > SKEW_FACTOR))

    first_singleton = lookup(ball.firsts, bundle) + len(ball.moves)
    singletons = F.sequence(
        first_singleton, first_singleton + lookup(ball.sizes, bundle) - 1
    ).cast("array<int>")
    variant = F.col("fingerprint").bitwiseXOR(
        lookup(ball.masks, bundle - len(ball.moves))
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64(variant), num_salts))
    return (
        explode_buckets(base_buckets)
        .join(skewed_buckets, "bucket", "left")
        .withColumn(
            "bundle",
            F.explode(
                F.when(num_salts.isNull(), F.array(bundle)).otherwise(singletons)
            ),
        )
        .select(
            "fingerprint",
            "bundle",
            (F.col("bucket") + F.shiftleft(salt, ball.width)).alias("bucket"),
        )
    )


def _with_component_roots(df: DataFrame, max_distance: int) -> DataFrame:
    """Add `root`, the smallest fingerprint in each row's connected component."""
    df = materialize(df)
    roots = connected_components(
        build_hamming_edges(df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _compute_simhash_bits(text: bytes, shingle_size: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_size, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def _find_collision_pairs(
    fingerprints: np.ndarray,
    source_indices: np.ndarray,
    masks: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct, verified index pairs linking each source of a shared variant to that variant's nearest source.

    If two fingerprints within `max_distance` collide at their midpoint, the nearest source is within `max_distance` of
    both, even when the distance is odd.
    """
    variants = fingerprints[source_indices] ^ masks
    sorted_variants = np.sort(variants)
    shared_variants = np.unique(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    collision_indices = np.flatnonzero(
        pc.is_in(variants, pa.array(shared_variants)).to_numpy(False)
    )
    collision_indices = collision_indices[
        np.lexsort(
            (np.bitwise_count(masks[collision_indices]), variants[collision_indices])
        )
    ]
    variants = variants[collision_indices]
    source_indices = source_indices[collision_indices]
    packed_pairs = np.unique(
        source_indices[np.searchsorted(variants, variants)] << 32 | source_indices
    )
    left = packed_pairs >> 32
    right = packed_pairs & 0xFFFFFFFF
    within_distance = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return left[within_distance], right[within_distance]


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (unmerged_edges := roots[left] != roots[right]).any():
        left = roots[left[unmerged_edges]]
        right = roots[right[unmerged_edges]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
