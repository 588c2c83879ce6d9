"""Job reporting: validation metrics, null map files and run records."""

import logging
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.sources.files import Files, join
from tickline.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

Metrics = dict[str, Any]

RUN_RECORD_SCHEMA = (
    "recorded_at timestamp, experiment string, run_name string, "
    "parameters map<string,string>, metric string, metric_value bigint"
)


def report(
    spark: SparkSession, report_dir: str, job: str, metrics: Metrics, sound: bool = True
) -> Metrics:
    """Log a job's metrics, as a warning if `sound` is false, and write them to `<job>.json` in `report_dir`."""
    summary = ", ".join(f"{name}={value}" for name, value in metrics.items())
    log.log(logging.INFO if sound else logging.WARNING, "%s: %s", job, summary)
    Files(spark).write_json(join(report_dir, f"{job}.json"), metrics)
    return metrics


def write_null_map(null_map: DataFrame, path: str) -> None:
    """Write the null map as CSV, sorted by dataset and descending null fraction.

    A single file is enough because there is only one row per column.
    """
    sorted_df = null_map.repartition(1).sortWithinPartitions(
        "dataset", F.desc("null_frac"), "column_name"
    )
    sorted_df.write.csv(
        path,
        "overwrite",
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_null_maps(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read null maps written by `write_null_map`, adding the last component of each path as `report`."""
    schema_ddl = "dataset string, column_name string, null_count bigint, null_frac double, row_count bigint"
    report_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    return spark.read.csv(paths, schema_ddl, header=True).withColumn(
        "report", report_name
    )


def new_run_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%d}_{uuid.uuid4().hex}"


def record_run(
    spark: SparkSession,
    path: str,
    experiment: str,
    run_name: str,
    parameters: Mapping[str, Any],
    metrics: Mapping[str, int],
    run_id: str | None = None,
) -> DataFrame:
    """Append one row per metric to the run history table, and return this run's stored rows."""
    now = datetime.now(timezone.utc)
    run_metadata = (
        now,
        experiment,
        run_name,
        [(name, str(value)) for name, value in parameters.items()],
    )
    metrics_df = create_small_dataframe(
        spark,
        [(*run_metadata, *metric) for metric in metrics.items()],
        RUN_RECORD_SCHEMA,
    )
    # Each run writes to its own partition, so concurrent runs can't conflict.
    partition_path = join(path, f"run_id={run_id or new_run_id()}")
    metrics_df.coalesce(1).write.parquet(partition_path, mode="append")
    return (
        spark.read.schema(RUN_RECORD_SCHEMA)
        .option("basePath", path)
        .parquet(partition_path)
    )
