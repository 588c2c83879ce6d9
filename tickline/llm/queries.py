"""Predefined queries over a directory containing the `documents`, `labels`, `embeddings` and `pages` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.language import LanguageFilters
from tickline.llm.licenses import format_labels, scan_licenses
from tickline.llm.mixing import Mixer, assign_cyclic_weights
from tickline.llm.packing import Limits, Packer, unpack_segments
from tickline.llm.quality_model import QualityModel, sample_labelled_docs
from tickline.llm.rule_ledger import MINIMAL_POLICY, PROSE_POLICY_V2, RuleLedger
from tickline.llm.simhash import group_near_duplicates
from tickline.llm.token_store import StorageLayout, TokenStore
from tickline.llm.tokens import ids_crc32
from tickline.llm.top_k import quantize, top_k_inner_products
from tickline.llm.url_rules import ALLOW, BLOCK, UrlRule
from tickline.llm.urls import classify_urls
from tickline.sources.tables import load
from tickline.sources.workspace import resolve_output_dir

MIN_QUALITY_SCORE = 0.3
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SOURCE_WEIGHTS = (1, 2, 3)
MIXER = Mixer(share=1.0, max_copies=3)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def held_out() -> Column:
    """Flag the holdout set excluded from training: 20% of ids, selected by hash, plus null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    ).alias("held_out")


def train_language_filters(spark: SparkSession, data_dir: str) -> LanguageFilters:
    return LanguageFilters.train(load(spark, data_dir, "documents").filter(~held_out()))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = (
        load(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )
    return QualityModel.train(
        sample_labelled_docs(load(spark, data_dir, "documents"), labels)
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, using EOS token id 1."""
    packer = Packer(
        Limits(tokens=2048, segments=128, loss_tokens=2048), pad_powers_of_two=False
    )
    return packer.pack_documents(docs, end_id=1, tokenizer_file=tokenizer_file)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, scored by the fraction of its n-grams that the language covers."""
    prediction = train_language_filters(spark, data_dir).identify("text")
    df = load(spark, data_dir, "documents").select(
        "doc_id", held_out(), prediction.alias("found")
    )
    return df.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.margin",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top-k neighbours of every 20th embedding by inner product, with vectors quantized in steps of 1/64."""
    vectors = load(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), quantize("embedding", 64)
    )
    vectors = vectors.toDF("id", "vector")
    return top_k_inner_products(
        vectors.filter("id % 20 = 0"), vectors, k
    ).withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets `MIN_QUALITY_SCORE`."""
    score = train_quality_model(spark, data_dir).score("text")
    df = load(spark, data_dir, "documents").select(
        "doc_id", held_out(), score.alias("score")
    )
    return df.withColumn("predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to similarity to rule-matched URLs."""
    classified = classify_urls(load(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write documents to a token store with EOS token id 0, then read back their offsets and checksums."""
    path = resolve_output_dir(spark, out_dir, "tokens")
    store = TokenStore.write(
        load(spark, data_dir, "documents"),
        path,
        end_id=0,
        tokenizer_file=tokenizer_file,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write documents as packed sequences, then read back each segment's position and token id checksum."""
    path = resolve_output_dir(spark, out_dir, "sequences")
    sequences = build_training_sequences(
        load(spark, data_dir, "documents"), tokenizer_file
    )
    sequences.write.options(**StorageLayout().options).parquet(path)
    return unpack_segments(spark.read.parquet(path)).select(
        F.col("example_id").alias("doc_id"),
        "start",
        F.col("length").cast("long"),
        ids_crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        F.col("offset").cast("long"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mentions, matched license notices and highest notice containment score."""
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels("phrases").alias("base_labels"),
        format_labels("phrases", "notices").alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = load(spark, data_dir, "documents")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    allocated = MIXER.allocate(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return allocated.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "expected_copies",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def rule_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the quality rule ledger and return each document's metrics and pass/fail result under the prose policy."""
    ledger = RuleLedger.write(
        load(spark, data_dir, "documents"), resolve_output_dir(spark, out_dir, "ledger")
    )
    return ledger.apply(PROSE_POLICY_V2).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~ledger.passes(MINIMAL_POLICY)).alias("base_failed"),
        *("kept", "failed_bits", "policy"),
        F.array_join("reasons", ",").alias("reasons"),
    )
