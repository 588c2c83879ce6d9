"""Fill missing values in wide tables and count them by row and by column."""

from collections import Counter
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tickline.functions.expressions import array_of, columns_to_array, quoted
from tickline.operators.wide import Folded, string_columns
from tickline.sources.tables import create_small_dataframe

FILL_VALUE = "UNK"

_FLOAT_TYPES = ("double", "float")


def fill_categorical(df: DataFrame, fill_value: str = FILL_VALUE) -> DataFrame:
    """Fill nulls in string columns only. Unlike `fillna`, this supports column names containing dots."""
    fill_literal = "'" + fill_value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    string_cols = set(string_columns(df))
    return df.selectExpr(
        *(
            (
                f"coalesce({quoted(c)}, {fill_literal}) AS {quoted(c)}"
                if c in string_cols
                else quoted(c)
            )
            for c in df.columns
        )
    )


def count_null_strings(df: DataFrame) -> Column:
    """Count the cells in each row that `fill_categorical` would replace."""
    string_cols = string_columns(df)
    return len(string_cols) - F.size(
        F.array_compact(columns_to_array(string_cols, "string"))
    )


def filled_cells(folded: Folded, fill_value: str = FILL_VALUE) -> Column:
    """Count the cells in each row that are not null, NaN or the fill value."""
    if folded.cell_type == "string":
        return F.size(F.filter("cells", lambda cell: cell != fill_value))
    return F.size(F.filter("cells", lambda cell: _is_present(cell, folded.cell_type)))


def null_map(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `dataset, column_name, null_count, null_frac, row_count` for every column, scanning each table once.

    NaN counts as null. Columns whose schema rules out both null and NaN are not read.
    """
    return _count_nulls({dataset: _fold_all(df) for dataset, df in tables.items()})


def folded_null_map(tables: Mapping[str, Folded]) -> DataFrame:
    """Compute null statistics for folded tables, matching `null_map` on their wide equivalents."""
    fully_folded = {}
    for dataset, folded in tables.items():
        other_fields = [field for field in folded.rows.schema if field.name != "cells"]
        null_indicators = array_of(
            (_null_indicator_sql(field, folded.cell_type) for field in other_fields),
            folded.cell_type,
        )
        cells_df = folded.rows.select(F.concat("cells", null_indicators).alias("cells"))
        fully_folded[dataset] = Folded(
            cells_df, [*folded.names, *(field.name for field in other_fields)]
        )
    return _count_nulls(fully_folded)


def _count_nulls(tables: Mapping[str, Folded]) -> DataFrame:
    cell_dfs, columns = [], []
    for dataset, folded in tables.items():
        has_value = _is_present(F.col("cell"), folded.cell_type)
        # Filter out missing cells early, but keep each row's first cell so that rows can still be counted.
        cell_dfs.append(
            folded.melt()
            .filter(has_value | (F.col("position") == 0))
            .select(
                (F.col("position") + len(columns)).alias("number"),
                has_value.alias("holds_value"),
            )
        )
        columns += [
            (index, dataset, name)
            for index, name in enumerate(folded.names, len(columns))
        ]
    counts_df = (
        reduce(DataFrame.union, cell_dfs)
        .groupBy("number")
        .agg(F.count_if("holds_value").alias("n_values"), F.count("*").alias("n_cells"))
    )
    null_count = F.col("row_count") - F.zeroifnull("n_values")
    return (
        create_small_dataframe(
            counts_df.sparkSession,
            columns,
            "number int, dataset string, column_name string",
        )
        .join(counts_df, "number", "left")
        .withColumn("row_count", F.max("n_cells").over(Window.partitionBy("dataset")))
        .withColumns(
            {"null_count": null_count, "null_frac": null_count / F.col("row_count")}
        )
        .select("dataset", "column_name", "null_count", "null_frac", "row_count")
        .fillna(0)
    )


def _fold_all(df: DataFrame) -> Folded:
    """Pack all columns into one array of the most common type. Columns of other types become null indicators."""
    type_counts = Counter(data_type for _, data_type in df.dtypes)
    cell_type = max(
        ("bigint", "double", "string"), key=lambda data_type: type_counts[data_type]
    )

    def build_cell_sql(field: StructField) -> str:
        use_raw_value = field.dataType.simpleString() == cell_type and field.nullable
        return (
            quoted(field.name)
            if use_raw_value
            else _null_indicator_sql(field, cell_type)
        )

    cells = array_of(map(build_cell_sql, df.schema), cell_type)
    return Folded(df.select(cells.alias("cells")), df.columns)


def _null_indicator_sql(field: StructField, cell_type: str) -> str:
    """Return a SQL expression that is null where the field is null or NaN, and 0 otherwise."""
    name = quoted(field.name)
    is_missing = (
        f"{name} IS NULL OR isnan({name})"
        if field.dataType.simpleString() in _FLOAT_TYPES
        else f"{name} IS NULL"
    )
    return f"if({is_missing}, NULL, cast(0 AS {cell_type}))"


def _is_present(cell: Column, data_type: str) -> Column:
    return (
        cell.isNotNull() & ~F.isnan(cell)
        if data_type in _FLOAT_TYPES
        else cell.isNotNull()
    )
