"""An append-only streaming sink that deduplicates by key across batches."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators.joins import build_range_filter
from tickline.sources.files import Files, join
from tickline.sources.lake import PARQUET, Storage

PERIOD = "period"
BATCH = "batch"

_COMMIT_MARKER = "_complete.json"


@dataclass(frozen=True)
class AppendTable:
    """A table partitioned by `period` and batch that serves as its own deduplication state.

    Duplicates can arrive arbitrarily late, so Spark's streaming deduplication would need unbounded state, and it
    shuffles all copies of a row to one task. Here duplicates are combined before the shuffle, and keys are looked
    up in columnar files. `period` must be derived from the row's content, so that duplicates share a partition
    and only the periods in the batch need to be scanned. Within them, files are sorted by key, so data outside
    the batch's key ranges is skipped.

    A week of one-minute batches would still leave ten thousand directories to scan. The keys and any `recalled`
    columns are therefore compacted into a sorted index next to the table every 32 batches, and again every 1,024.
    `merged_batches` sets these compaction sizes; each must divide the next.

    Replays are idempotent: each batch writes its own partitions and deduplicates only against earlier batches.
    """

    spark: SparkSession
    path: str
    key: str
    storage: Storage = PARQUET
    recalled: tuple[str, ...] = ()
    merged_batches: tuple[int, ...] = (32, 1024)

    def add_new(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the distinct rows whose keys do not appear in earlier batches."""
        return self.append(self.unseen(df, batch_id), batch_id)

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        distinct_df = df.distinct()
        if batch_id == 0 or not (history_df := self.earlier(df, batch_id)).inputFiles():
            return distinct_df
        candidates_df = history_df.filter(build_range_filter(df, self.key))
        return distinct_df.join(
            candidates_df.select(self.key).distinct(), self.key, "anti"
        )

    def earlier(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Read the key, `recalled` columns and period from earlier batches, for the periods in `df`.

        The result may contain duplicates.
        """
        template_df = df.select(self.key, *self.recalled, PERIOD)
        return self._recall(
            range(batch_id), collect_periods(df), template_df, self.merged_batches
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back from storage."""
        batch_df = df.withColumn(
            BATCH, F.lit(batch_id).cast("long")
        ).sortWithinPartitions(PERIOD, BATCH, self.key)
        self.storage.replace_partitions(
            batch_df, self.path, [PERIOD, BATCH], rebalance=False
        )
        return self._read_batches([batch_id], ["*"], df)

    def read(self) -> DataFrame:
        return self.storage.read(self.spark, self.path).drop(PERIOD, BATCH)

    def _recall(
        self,
        batch_ids: range,
        periods: list,
        template_df: DataFrame,
        sizes: tuple[int, ...],
    ) -> DataFrame:
        """Read the batches from the largest key indexes that fit, building missing indexes from smaller ones."""
        if not sizes:
            return self._read_batches(batch_ids, periods, template_df)
        size, smaller_sizes = sizes[-1], sizes[:-1]
        spans = [
            batch_ids[start : start + size]
            for start in range(0, len(batch_ids) - size + 1, size)
        ]
        tail_df = self._recall(
            batch_ids[size * len(spans) :], periods, template_df, smaller_sizes
        )
        if not spans:
            return tail_df
        fs = Files(self.spark)
        index_dir = f"{join(self.path)}_keys"
        indexes = {f"batches={span[0]}_to_{span[-1]}": span for span in spans}
        committed = {
            path.split("/")[-2]
            for path in fs.glob(
                join(index_dir, _build_brace_glob(indexes), _COMMIT_MARKER)
            )
        }
        for name in indexes.keys() - committed:
            self._write_list(
                self._recall(indexes[name], ["*"], template_df, smaller_sizes),
                join(index_dir, name),
            )
        return tail_df.union(
            self._read_matching(
                index_dir,
                template_df,
                indexes,
                [f"{PERIOD}={period}" for period in periods],
            )
        )

    def _write_list(self, df: DataFrame, path: str) -> None:
        """Write a sorted key index. A retry appends to partial output, which may duplicate rows but deletes no files."""
        sort_columns = (PERIOD, self.key)
        sorted_df = (
            df.repartitionByRange(*sort_columns)
            .distinct()
            .sortWithinPartitions(*sort_columns)
        )
        sorted_df.write.save(
            path, self.storage.format, "append", PERIOD, compression=self.storage.codec
        )
        Files(self.spark).write_json(join(path, _COMMIT_MARKER), True)

    def _read_batches(
        self, batch_ids: Iterable[int], periods: list, template_df: DataFrame
    ) -> DataFrame:
        levels = [f"{PERIOD}={period}" for period in periods], [
            f"{BATCH}={batch_id}" for batch_id in batch_ids
        ]
        return self._read_matching(self.path, template_df, *levels)

    def _read_matching(
        self, base_path: str, template_df: DataFrame, *levels: Collection[str]
    ) -> DataFrame:
        """Read the subdirectories that match one of the given names at each level."""
        paths = (
            Files(self.spark).glob(join(base_path, *map(_build_brace_glob, levels)))
            if all(levels)
            else []
        )
        reader = self.spark.read.format(self.storage.format).options(
            **({"basePath": base_path} if paths else {})
        )
        return reader.load(paths, schema=template_df.schema).select(template_df.columns)


def collect_periods(df: DataFrame) -> list[int]:
    return [period for (period,) in df.select(PERIOD).distinct().collect()]


def _build_brace_glob(names: Iterable[str]) -> str:
    return "{" + ",".join(names) + "}"
