"""Parse CSV exports archived as two tables: `files` with the headers and `lines` with the raw text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.cells import header_names, parse_integer, split_cells
from tickline.parallel import repartition_small_input
from tickline.sources.exports import ID


def parse_archived_headers(files: DataFrame) -> DataFrame:
    """Replace each file's header text with an array of column `names`."""
    return files.withColumn("names", header_names(F.col("header_text"))).drop(
        "header_text"
    )


def summarize_archived_columns(files: DataFrame) -> DataFrame:
    """Count the files containing each column other than Id. Returns `dataset, column_name, n_files`."""
    return (
        parse_archived_headers(files)
        .select("dataset", F.explode(F.array_distinct("names")).alias("column_name"))
        .filter(F.col("column_name") != ID)
        .groupBy("dataset", "column_name")
        .agg(F.count("*").alias("n_files"))
    )


def parse_archived_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each line into `cells` and an `id` (null if invalid), and add its file's `dataset` and `names`."""
    headers = parse_archived_headers(files).select("file_id", "dataset", "names")
    id_cell = F.get("cells", (F.array_position("names", ID) - 1).cast("int"))
    return (
        repartition_small_input(lines, "line_id")
        .join(headers, "file_id")
        .withColumn("cells", split_cells(F.col("line_text")))
        .withColumn("id", parse_integer(id_cell))
    )


def parse_archived_cells(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `dataset, id, column_name, cell` for every non-empty, named cell in rows with a valid Id."""
    named_cells = F.when(F.col("id").isNotNull(), F.arrays_zip("names", "cells"))
    return (
        parse_archived_rows(files, lines)
        .select("dataset", "id", F.inline(named_cells).alias("column_name", "cell"))
        .filter((F.col("cell") != "") & (F.col("column_name") != ID))
    )
