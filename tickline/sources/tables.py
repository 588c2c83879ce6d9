"""The plant's typed tables: one Parquet file or directory per table, named `<table>.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickline.sources.files import join

NUMERIC = "train_numeric"
CATEGORICAL = "train_categorical"
DATE = "train_date"
DATASETS = (NUMERIC, CATEGORICAL, DATE)

FEED = "event_log"
LABELS = "event_labels"
CORRECTIONS = "date_corrections"
EXPORT_FILES = "export_files"
EXPORT_LINES = "export_lines"

# By default, a file stream silently skips files more than a week older than the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(join(data_dir, f"{table}.parquet"))


def load_wide(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the three wide tables, keyed by dataset name."""
    return {dataset: load(spark, data_dir, dataset) for dataset in DATASETS}


def load_stream(
    spark: SparkSession, data_dir: str, table: str, bytes_per_batch: int = 16 << 30
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
    reader = spark.readStream.schema(load(spark, data_dir, table).schema).options(
        **NO_FILE_AGE_LIMIT_OPTIONS
    )
    # A file stream requires a directory or a glob; this glob matches whether the table is a file or a directory.
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
        join(data_dir, f"{{{table}.parquet}}")
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as one per column or metric, using Arrow to avoid Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
