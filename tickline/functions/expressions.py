"""Column expression helpers.

Expressions over hundreds of columns are built as SQL strings and parsed once, which is much
faster than one JVM call per column.
"""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Handles dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def enable_case_sensitivity_if_needed(
    spark: SparkSession, column_names: Iterable[str]
) -> None:
    """Make the session case-sensitive if any column names differ only in case.

    The setting is not restored, because such a table is unusable in a case-insensitive session.
    """
    distinct_names = set(column_names)
    if len({name.lower() for name in distinct_names}) < len(distinct_names):
        spark.conf.set("spark.sql.caseSensitive", True)


def array_of(expressions: Iterable[str], element_type: str) -> Column:
    """Build an array from SQL expressions, with the given element type even when it is empty."""
    return F.expr(f"array({', '.join(expressions)})").cast(f"array<{element_type}>")


def columns_to_array(column_names: Iterable[str], element_type: str) -> Column:
    """Combine the named columns into a single array column."""
    return array_of(map(quoted, column_names), element_type)


def constant_array(values: Iterable, element_type: str) -> Column:
    """Embed values in the query plan as a single array constant. Pass structs as dicts."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def array_sum(values: Column | str, data_type: str = "double") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, value: acc + value)


def div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the exact integer quotient, rounded toward negative infinity."""
    return div(dividend, divisor) - (dividend % divisor < 0).cast("long")


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values (Spark orders NaN above infinity), and null for null."""
    return F.abs(value) < float("inf")


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values whose magnitude is below `tolerance` with 0 to suppress floating-point error."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
