"""Helpers for running Spark actions concurrently and tuning parallelism."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickline.sources.files import Files

T = TypeVar("T")

# Default Parquet row group size. Files can be split only at row group boundaries.
_ROW_GROUP_BYTES = 128 << 20

# Sorting this many narrow rows, or cells of wide rows, takes a few hundred megabytes per task.
ROWS_PER_TASK = 1_500_000
CELLS_PER_TASK = 4_000_000


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, rows: int, at_least: int, at_most: int = 500_000
) -> int:
    """Return the task count for repeatedly read data: one per core, subject to the limits on rows per task."""
    return max(
        min(spark.sparkContext.defaultParallelism, rows // at_least),
        math.ceil(rows / at_most),
        1,
    )


@contextmanager
def in_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily run scans and shuffles in roughly `tasks` tasks, at least one per core. No-op if `tasks` <= 1.

    Spark sizes tasks by compressed bytes. Events and sparse rows compress so well that one task can need gigabytes
    of memory. The config is session-wide, so two of these contexts must not run concurrently.
    """
    num_partitions = max(tasks, spark.sparkContext.defaultParallelism)
    overrides = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    original_conf = (
        {key: spark.conf.get(key, None) for key in overrides} if tasks > 1 else {}
    )
    try:
        for key in original_conf:
            spark.conf.set(key, overrides[key])
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parallelism_by_rows(rows: DataFrame) -> AbstractContextManager[None]:
    """Return an `in_tasks` context sized for a narrow table. Triggers a count."""
    return in_tasks(rows.sparkSession, math.ceil(rows.count() / ROWS_PER_TASK))


def parallelism_by_cells(
    rows: DataFrame, cells_per_row: int
) -> AbstractContextManager[None]:
    """Return an `in_tasks` context sized for a wide table and the events derived from its cells. Triggers a count."""
    return in_tasks(
        rows.sparkSession, math.ceil(rows.count() * cells_per_row / CELLS_PER_TASK)
    )


def repartition_small_input(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition ahead of expensive processing if the input is a single file too small to split across all cores."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    too_small = (
        len(files) == 1
        and Files(spark).size(unquote(files[0])) < cores * _ROW_GROUP_BYTES
    )
    return rows.repartition(cores, unique_key) if too_small else rows
