"""Read and write data lake tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickline.functions.expressions import enable_case_sensitivity_if_needed
from tickline.sources.files import Files, join

LAKE_PARTITIONS = ("line_key", "station_last")
SHARD = "shard"

_SCHEMA_FILE = "_schema.json"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class MissingInputs(FileNotFoundError):
    """Raised when a job's required inputs are missing. The message lists all of them, not just the first."""


@dataclass(frozen=True)
class Storage:
    """Table storage options and I/O. Accepts any format the session supports, such as `parquet` or `orc`."""

    format: str = "parquet"
    codec: str = "zstd"
    skip_corrupt_files: bool = False
    rows_per_file: int = 0

    def with_rows_per_file(self, max_rows: int) -> "Storage":
        return replace(self, rows_per_file=max_rows)

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite a table and read it back. The output of `rebalance_for_write` needs no further rebalancing."""
        self._save(df, path, partition_by, rebalance, "static")
        return self.read(df.sparkSession, path, df.schema)

    def write_shards(
        self, df: DataFrame, path: str, num_shards: int, *sort_columns: str
    ) -> DataFrame:
        """Like `write`, with one file per non-empty `shard` partition, sorted by id. With 0 shards Spark picks the layout.

        An id's shard depends only on the shard count, so it is consistent across tables and clusters.
        """
        if not num_shards:
            return self.write(df, path)
        sharded_df = df.withColumn(
            SHARD, F.pmod(F.xxhash64("id"), F.lit(num_shards)).cast("int")
        )
        sorted_df = sharded_df.repartitionById(num_shards, SHARD).sortWithinPartitions(
            SHARD, "id", *sort_columns
        )
        return self.write(sorted_df, path, [SHARD], rebalance=False).drop(SHARD)

    def replace_partitions(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str],
        rebalance: bool = True,
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._save(df, path, partition_by, rebalance, "dynamic")

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> DataFrame:
        reader = spark.read.format(self.format).option(
            "ignoreCorruptFiles", self.skip_corrupt_files
        )
        if self.format == "delta":
            # Delta stores the schema in its transaction log and rejects a user-specified one.
            return reader.load(path)
        # Without schema merging, Spark infers the schema from a single file, which may be corrupt.
        reader = reader.option("mergeSchema", self.skip_corrupt_files)
        schema = schema or Files(spark).read_json(join(path, _SCHEMA_FILE))
        if schema:
            enable_case_sensitivity_if_needed(
                spark,
                (
                    StructType.fromDDL(schema) if isinstance(schema, str) else schema
                ).names,
            )
        return reader.load(path, schema=schema)

    def is_complete(self, spark: SparkSession, path: str) -> bool:
        """Return whether the table exists and its last overwrite succeeded."""
        return Files(spark).exists(
            join(path, "_delta_log" if self.format == "delta" else "_SUCCESS")
        )

    def require(self, spark: SparkSession, *paths: str) -> None:
        if missing := [path for path in paths if not self.is_complete(spark, path)]:
            raise MissingInputs(
                f"Input tables are missing or unfinished: {', '.join(missing)}"
            )

    def _save(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str],
        rebalance: bool,
        overwrite_mode: str,
    ) -> None:
        if partition_by and rebalance:
            df = rebalance_for_write(df, partition_by)
        options = {
            "compression": self.codec,
            "partitionOverwriteMode": overwrite_mode,
            _SUCCESS_MARKER_CONF: True,
        }
        writer = df.write.option("maxRecordsPerFile", self.rows_per_file)
        writer.save(
            path, self.format, "overwrite", list(partition_by) or None, **options
        )
        if partition_by:
            write_schema(df.sparkSession, path, df.schema.toDDL())


def write_schema(spark: SparkSession, path: str, schema_ddl: str) -> None:
    """Write the table's schema to a sidecar file.

    Schema inference is unreliable: partition directories carry no types, older files lack newer columns, and an
    empty table may have no data files.
    """
    Files(spark).write_json(join(path, _SCHEMA_FILE), schema_ddl)


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance and sort for a partitioned write, so small partitions get one file and large ones span several tasks."""
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)


PARQUET = Storage()
