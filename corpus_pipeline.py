"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage consumes the previous stage's output. The two models are trained on the labelled tables in `sf_dir`.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickline.llm import queries
from tickline.llm.language import filter_by_language
from tickline.llm.mixing import assign_cyclic_weights
from tickline.llm.simhash import drop_near_duplicates
from tickline.llm.stages import StagePipeline
from tickline.session import build_session
from tickline.sources.tables import load
from tickline.sources.workspace import IterativeMaterializer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the minimum quality score. Null text is scored as empty; without labels, keep all rows."""
    return docs.filter(
        queries.train_quality_model(spark, sf_dir).score("text")
        >= queries.MIN_QUALITY_SCORE
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the trained languages."""
    return filter_by_language(docs, queries.train_language_filters(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates. Blank texts form one group."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving ids. Null counts as a separate source."""
    return queries.MIXER.mix(docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence. Duplicates are packed too, and null text yields only the end token."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each output as Parquet on shared storage for the next stage."""
    docs = load(spark, sf_dir, "documents")
    materializer = IterativeMaterializer()
    for _, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, save each stage's output and show the stage funnel. Restarts resume from saved outputs."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a folder that every executor can reach")
    parser.add_argument(
        "--redo-from",
        choices=dict(STAGES),
        help="run this stage and all later ones again",
    )
    args = parser.parse_args(argv)
    pipeline = StagePipeline(build_session(), STAGES, args.out_dir)
    pipeline.run(args.data_dir, side_tables=["labels"], redo_from=args.redo_from)
    pipeline.funnel().show(truncate=False)


if __name__ == "__main__":
    main()
