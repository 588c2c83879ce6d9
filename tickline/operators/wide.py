"""Sparse wide tables with one row per product and one column per sensor."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.expressions import (
    constant_array,
    enable_case_sensitivity_if_needed,
    quoted,
)

KEY_COLUMNS = ("line_key", "station_first", "station_last", "n_events")

_NON_CELL_COLUMNS = ("id", "response", *KEY_COLUMNS)


def cell_columns(df: DataFrame) -> list[str]:
    """Return a wide table's column names, excluding the id, label and key columns."""
    return [name for name in df.columns if name not in _NON_CELL_COLUMNS]


def string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


@dataclass(frozen=True)
class Folded:
    """A wide table with the columns in `names` packed into a single array column, `cells`.

    Spark plans and generates code per column, and disables whole-stage codegen above 100 columns. Columns are
    therefore packed right after the scan and expanded right before the write, keeping intermediate schemas narrow.
    """

    rows: DataFrame
    names: list[str]

    @classmethod
    def of(cls, df: DataFrame, *excluded_cols: str) -> "Folded":
        """Pack the cell columns, except `excluded_cols`, into an array. Spark casts them to their common type."""
        names = [name for name in cell_columns(df) if name not in excluded_cols]
        passthrough_cols = [
            name for name in df.columns if name in (*_NON_CELL_COLUMNS, *excluded_cols)
        ]
        return cls(
            df.selectExpr(
                *passthrough_cols, f"array({', '.join(map(quoted, names))}) AS cells"
            ),
            names,
        )

    @property
    def cell_type(self) -> str:
        return self.rows.schema["cells"].dataType.elementType.simpleString()

    def unfold(self) -> DataFrame:
        """Expand the array back to wide format: `id`, the cell columns, then any other columns."""
        enable_case_sensitivity_if_needed(
            self.rows.sparkSession, [*self.names, *self.rows.columns]
        )
        cell_exprs = (
            f"cells[{position}] AS {quoted(name)}"
            for position, name in enumerate(self.names)
        )
        passthrough_cols = (
            quoted(name) for name in self.rows.columns if name not in ("id", "cells")
        )
        return self.rows.selectExpr("id", *cell_exprs, *passthrough_cols)

    def with_rows(self, df: DataFrame) -> "Folded":
        return Folded(df, self.names)

    def with_cells(self, cells: Column) -> "Folded":
        return self.with_rows(self.rows.withColumn("cells", cells))

    def once_per_id(self) -> "Folded":
        """Deduplicate by id. Assumes rows with the same id are identical."""
        return self.with_rows(self.rows.dropDuplicates(["id"]))

    def melt(self) -> DataFrame:
        """Unpivot to one row per `cell`, including nulls, with the `position` of its source column."""
        # With plain posexplode, Spark would build the array a second time just to check that it isn't empty.
        return self.rows.select(
            "*", F.posexplode_outer("cells").alias("position", "cell")
        ).drop("cells")

    def column_name(self) -> Column:
        """Return the source column name for each row produced by `melt`."""
        return constant_array(self.names, "string")[F.col("position")].alias(
            "column_name"
        )
