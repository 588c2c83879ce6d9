"""Spark session setup for the CLI. Library functions use the session provided by the caller."""

import os
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Header names that differ only in case are different columns.
    "spark.sql.caseSensitive": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # With hundreds of columns, smaller batches fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Sparse rows compress so well that even a small shuffle block is expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The same applies to files. By default, one task would read a lake's few large files and many tasks its small ones.
    "spark.sql.files.openCostInBytes": "256k",
    # Wide projections are slow to compile. Cache the generated code and share it between the session and its streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One sketch per sensor or per station and day fits in memory; the default threshold of 128 would force a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(conf: Mapping[str, Any] | None = None) -> SparkSession:
    """Get or create a session with `SESSION_DEFAULTS` and any overrides in `conf`."""
    options = {**SESSION_DEFAULTS, **_get_local_memory_conf(), **(conf or {})}
    return SparkSession.builder.appName("tickline").config(map=options).getOrCreate()


def _get_local_memory_conf() -> dict[str, str]:
    """Return config for 1 GB of driver memory per core (at least 2 GB), unless launched by spark-submit.

    Spark's default of 1 GB in total isn't enough to write thousands of columns on one machine.
    """
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return (
        {}
        if is_spark_submit
        else {"spark.driver.memory": f"{max(os.cpu_count() or 1, 2)}g"}
    )
