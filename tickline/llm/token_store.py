"""Parquet storage for a tokenized corpus, laid out for data skipping.

`tokens/` has one row per document in ascending `doc_id` order, with token ids in a list column. `shards/` has one row
per file, with the global offset of its first token. Row groups and pages are kept small so that reads by id or token
offset can prune them using Parquet statistics and page indexes on the sorted columns. Metadata-only queries read no
token data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.text import limit_arrow_batch_size, lengths_to_offsets, sanitize_text
from tickline.llm.tokens import encode_batches, read_tokenizer
from tickline.sources.files import join

_TOKENS_SCHEMA = "doc_id long, shard int, ids array<int>, n_tokens long, shard_start long, shard_end long"
_SHARDS_SCHEMA = "shard int, n_documents long, shard_tokens long, first_token long"

# The Parquet v2 writer uses DELTA_BINARY_PACKED for integers that are not dictionary-encoded.
_ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": True, "parquet.writer.version": "v1"},
    "delta": {"parquet.enable.dictionary": False, "parquet.writer.version": "v2"},
}


@dataclass(frozen=True)
class StorageLayout:
    """Parquet writer settings for a token store.

    Use `dictionary` encoding for text that uses a small part of the vocabulary, and `delta` for numerically close ids.
    Spark decodes thousands of rows at once, but never more than a row group, so row group size bounds reader memory.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 4 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    codec: str = "zstd"

    @property
    def options(self) -> dict:
        if self.encoding not in _ENCODINGS:
            raise ValueError(f"The encoding must be one of: {', '.join(_ENCODINGS)}")
        return _ENCODINGS[self.encoding] | {
            "compression": self.codec,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so the writer must check sizes more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus in Parquet. Reads include `start`, the global offset of each row's first token."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        end_id: int | None,
        tokenizer_file: str | None = None,
        layout: StorageLayout = StorageLayout(),
    ) -> "TokenStore":
        """Tokenize `doc_id, text` rows into a new store. If the store exists, fail without modifying it.

        All rows are stored, including duplicates. Null text is treated as empty, null ids sort first, and ties on id are
        broken by text hash. Texts are shuffled before tokenization because they are smaller than their token ids.
        """
        limit_arrow_batch_size(docs.sparkSession)
        # The input partition id is the last sort key only so that heavily duplicated rows can be split across files.
        keyed = docs.select(
            F.col("doc_id").cast("long"),
            "text",
            F.xxhash64("text"),
            F.spark_partition_id(),
        )
        sort_keys = ("doc_id", "text_hash", "origin")
        sorted_docs = (
            keyed.toDF("doc_id", "text", *sort_keys[1:])
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        texts = sorted_docs.select(
            "doc_id",
            F.spark_partition_id().alias("shard"),
            sanitize_text("text").alias("text"),
        )
        tokenizer_json = read_tokenizer(tokenizer_file)
        tokens = texts.mapInArrow(
            lambda batches: _with_positions(
                encode_batches(batches, tokenizer_json, end_id)
            ),
            _TOKENS_SCHEMA,
        )
        tokens.write.options(**layout.options).parquet(join(path, "tokens"))

        store = cls(docs.sparkSession, path)
        totals = F.count("*").alias("n_documents"), F.sum("n_tokens").alias(
            "shard_tokens"
        )
        shard_offset = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shards = (
            store._tokens()
            .groupBy("shard")
            .agg(*totals)
            .withColumn("first_token", shard_offset)
        )
        shards.write.parquet(join(path, "shards"))
        return store

    def documents(self) -> DataFrame:
        """Return `doc_id, start, n_tokens, ids`. Filters on `doc_id` are pushed down to row groups and pages."""
        return self._placed(self._tokens())

    def metadata(self) -> DataFrame:
        """Return `doc_id, start, n_tokens` without reading any token ids."""
        return self.documents().drop("ids")

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return `doc_id, start, ids` for the document slices in the global token range [start, end)."""
        shard_offset = F.col("first_token")
        shard_size = F.col("shard_tokens")
        overlapping_shards = self._shards().filter(
            (shard_offset < end)
            & (shard_offset + shard_size > start)
            & F.lit(start < end)
        )
        bounds = (
            overlapping_shards.agg(
                F.min("shard"), F.min(shard_offset), F.max("shard"), F.max(shard_offset)
            )
            .fillna(-1)
            .first()
        )
        min_shard, min_offset, max_shard, max_offset = bounds
        shard = F.col("shard")
        start_filter = (shard > min_shard) | (
            (shard == min_shard) & (F.col("shard_end") > start - min_offset)
        )
        end_filter = (shard < max_shard) | (
            (shard == max_shard) & (F.col("shard_start") < end - max_offset)
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
        sliced_ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        docs = self._placed(self._tokens().filter(start_filter & end_filter))
        return docs.select(
            "doc_id", slice_start.alias("start"), sliced_ids.alias("ids")
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        # The shard table is safe to broadcast: it has one small row per write task.
        joined = tokens.join(F.broadcast(self._shards()), "shard")
        return joined.select(
            "doc_id",
            (F.col("first_token") + F.col("shard_start")).alias("start"),
            "n_tokens",
            "ids",
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(join(self.path, "tokens"))

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(join(self.path, "shards"))


def _with_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in batches:
        lengths = batch["ids"].value_lengths().cast(pa.int64())
        offsets = token_offset + lengths_to_offsets(lengths.to_numpy())
        token_offset = offsets[-1]
        positions = {
            "n_tokens": lengths,
            "shard_start": offsets[:-1],
            "shard_end": offsets[1:],
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns, strict=True)) | positions
        )
