"""Late-arriving corrections to individual cells of the date table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.expressions import constant_array
from tickline.operators.joins import force_sort_merge_join
from tickline.operators.wide import Folded


def correction_rejection_reason(columns: Sequence[str]) -> Column:
    """Return `no_id`, `unknown_column`, or null for a valid correction. Column names must match exactly."""
    is_known = F.coalesce(
        F.array_contains(constant_array(columns, "string"), F.col("column_name")),
        F.lit(False),
    )
    return F.when(F.col("id").isNull(), "no_id").when(~is_known, "unknown_column")


def get_latest_corrections(valid_corrections: DataFrame) -> DataFrame:
    """Return the latest correction per cell by `issued_tick`, breaking ties by the highest `correction_id`."""
    latest = F.max(F.struct("issued_tick", "correction_id", "tick")).alias("winner")
    return (
        valid_corrections.groupBy("id", "column_name")
        .agg(latest)
        .select("id", "column_name", "winner.*")
    )


def build_corrected_rows(date_table: Folded, valid_corrections: DataFrame) -> Folded:
    """Return the updated rows of the corrected products. `date_table` holds their current rows, one per id.

    Each corrected cell takes the tick of its latest correction, and a null tick clears it. An unknown id starts
    from a row of nulls.
    """
    patches = (
        get_latest_corrections(valid_corrections)
        .groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("column_name", "tick"))).alias(
                "patch"
            )
        )
    )

    def apply_patch(column_name: Column, tick: Column) -> Column:
        return F.when(
            F.map_contains_key("patch", column_name), F.col("patch")[column_name]
        ).otherwise(tick)

    cells = F.zip_with(
        constant_array(date_table.names, "string"),
        F.coalesce("cells", F.array()),
        apply_patch,
    )
    return date_table.with_rows(
        patches.join(force_sort_merge_join(date_table.rows), "id", "left").select(
            "id", cells.alias("cells")
        )
    )
