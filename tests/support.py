"""Shared test helpers for comparing results and running SQL over a directory of tables."""

import itertools
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from typing import Any
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query with each table in `data_dir` registered as a view, and return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    left, right = (
        rows_of(r) if isinstance(r, DataFrame) else sorted(r, key=_row_sort_key)
        for r in (actual, expected)
    )
    for row, expected_row in zip(left, right, strict=False):
        assert _is_close(
            row, expected_row
        ), f"found {row}, expected {expected_row} ({len(left)} and {len(right)} rows)"
    assert len(left) == len(right), f"found {len(left)} rows, expected {len(right)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> int:
    """Assert that `actual` matches the result of a DuckDB query, and return the number of rows compared."""
    expected_cols, expected_rows = run_sql(query, data_dir)
    assert (
        actual.columns == expected_cols
    ), f"found columns {actual.columns}, expected {expected_cols}"
    assert_same_rows(actual, expected_rows)
    return len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield row counts for the block's tasks, set on exit: `read` from files, `written` to files and `shuffled`.

    `per_task` is the maximum, across stages, of the mean number of rows written or shuffled per task.
    """
    sc = spark.sparkContext
    metrics = SimpleNamespace()

    def iter_stages() -> Any:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        return (
            sc._jsc.sc()
            .statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    last_stage_id = iter_stages().next().stageId() if iter_stages().hasNext() else -1
    yield metrics
    stages_newest_first, metrics.read, metrics.written = iter_stages(), 0, 0
    metrics.shuffled = metrics.per_task = 0
    while (
        stages_newest_first.hasNext()
        and (stage := stages_newest_first.next()).stageId() > last_stage_id
    ):
        metrics.read += stage.inputRecords()
        metrics.written += stage.outputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        rows_produced = stage.outputRecords() + stage.shuffleWriteRecords()
        metrics.per_task = max(
            metrics.per_task, rows_produced / max(stage.numTasks(), 1)
        )


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner: object, method: str, call: int) -> Iterator[None]:
    """Patch a method to raise `Stop` instead of running, from call number `call` (1-based) onward."""
    original_method = getattr(owner, method)
    call_counter = itertools.count(1)

    def call_or_raise(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) >= call:
            raise Stop
        return original_method(*args, **kwargs)

    with mock.patch.object(owner, method, call_or_raise):
        yield


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def _row_sort_key(row: tuple) -> tuple[list[str], list[str]]:
    """Return a sort key that compares exact values before floats, whose last digits may differ."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
