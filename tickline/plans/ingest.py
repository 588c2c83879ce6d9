"""Stage 1: ingest CSV exports into three keyed, partitioned lake tables, and write a null map and a run record."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.config import Settings
from tickline.functions.stations import LAX_DATE_COLUMN_PATTERN
from tickline.operators.keys import (
    compute_key_coverage,
    aggregate_product_keys,
    join_keys,
)
from tickline.operators.missing import fill_categorical, filled_cells, folded_null_map
from tickline.operators.wide import KEY_COLUMNS, Folded
from tickline.parallel import run_concurrently
from tickline.sources.exports import (
    ID,
    RESPONSE,
    Delivery,
    ExportFile,
    ParsedExport,
    find_exports,
    list_exports,
)
from tickline.sources.files import Files, join
from tickline.sources.lake import LAKE_PARTITIONS, MissingInputs, rebalance_for_write
from tickline.sources.reports import (
    Metrics,
    new_run_id,
    read_null_maps,
    record_run,
    report,
    write_null_map,
)
from tickline.sources.tables import CATEGORICAL, DATASETS, DATE, create_small_dataframe
from tickline.sources.workspace import materialize

KEYS = "product_keys"
QUARANTINE = "quarantine/rows_without_id"
NULL_MAP_REPORT = "report.null_map"
KEYS_SCHEMA = ", ".join(["id bigint", *(f"{name} int" for name in KEY_COLUMNS)])

# With streaming ingestion, each lake partition has a subdirectory for every batch that wrote rows to it.
INGEST_BATCH = "ingest_batch"


def open_delivery(
    spark: SparkSession, settings: Settings, files: list[ExportFile]
) -> Delivery:
    return Delivery(spark, files, settings.decimal_ticks, settings.skip_corrupt_files)


def ingest(
    spark: SparkSession, settings: Settings, delivery: Delivery | None = None
) -> Metrics:
    """Overwrite the lake from all files under `raw_dir`. Rows without an Id are quarantined; duplicates are kept.

    If `delivery` is given, only its files are read, and datasets with no files in it are skipped.
    """
    settings.require("raw_dir", "lake_dir")
    delivery = delivery or open_delivery(
        spark, settings, find_exports(spark, settings.raw_dir)
    )
    exports = run_concurrently(
        spark, *(partial(delivery.parsed, dataset) for dataset in delivery.datasets)
    )
    tables = {export.dataset: export.folded() for export in exports}
    keys = (
        aggregate_product_keys(tables[DATE], LAX_DATE_COLUMN_PATTERN)
        if DATE in tables
        else create_small_dataframe(spark, [], KEYS_SCHEMA)
    )

    keys, quarantine = run_concurrently(
        spark,
        partial(settings.storage.write, keys, settings.lake_path(KEYS)),
        lambda: settings.storage.write(
            rows_without_id(exports), settings.lake_path(QUARANTINE)
        ),
    )
    lake, null_map, coverage, (quarantined_count,) = run_concurrently(
        spark,
        lambda: _write_keyed(tables, keys, settings, settings.fill_word),
        lambda: materialize(_compute_lake_null_map(tables, keys, settings.fill_word)),
        compute_key_coverage(keys).first,
        quarantine.agg(F.sum("occurrences")).first,
    )

    run_id = new_run_id()
    null_map_path = join(settings.reports_path, "null_maps", f"{run_id}.csv")
    _, row_counts = run_concurrently(
        spark,
        lambda: write_null_map(null_map, null_map_path),
        null_map.filter("column_name = 'id'").select("dataset", "row_count").collect,
    )
    metrics = (
        compute_size_metrics(lake, dict(row_counts))
        | coverage.asDict()
        | {"rows_quarantined": quarantined_count or 0}
    )
    details = {
        NULL_MAP_REPORT: null_map_path,
        "skipped": ",".join(name for name in DATASETS if name not in lake),
    }
    record_ingest(spark, settings, metrics, details, run_id)
    return report(spark, settings.reports_path, "ingest", metrics)


def ingest_deliveries(
    spark: SparkSession, settings: Settings, delivery_dirs: Mapping[int, str]
) -> None:
    """Ingest deliveries in ascending order, each into a separate lake, recording all runs in a shared run log."""
    for delivery_number, delivery_dir in sorted(delivery_dirs.items()):
        if not (files := list_exports(spark, delivery_dir)):
            raise MissingInputs(f"No CSV file under {delivery_dir}")
        delivery_settings = replace(
            settings,
            raw_dir=delivery_dir,
            lake_dir=settings.lake_path(f"delivery_{delivery_number}"),
            reports_dir=settings.reports_path,
            tags=settings.tags | {"delivery": delivery_number},
        )
        ingest(spark, delivery_settings, open_delivery(spark, delivery_settings, files))


def read_null_map_history(
    spark: SparkSession, settings: Settings, tag: str = "delivery"
) -> DataFrame:
    """Read the null map of the latest run for each integer value of `tag`.

    Returns the tag, the null map's columns (with Id and Response named as in the source files) and `prev_null_frac`:
    the column's null fraction at the closest lower tag value that reports it.
    """
    tag_value = F.col("parameters")[f"tag.{tag}"].try_cast("int")
    path = F.col("parameters")[NULL_MAP_REPORT]
    runs = spark.read.parquet(join(settings.reports_path, "runs")).filter(
        tag_value.isNotNull() & path.isNotNull()
    )
    latest_runs = runs.groupBy(tag_value.alias(tag)).agg(
        F.max_by(path, "recorded_at").alias("report")
    )
    null_maps = read_null_maps(
        spark, [report_path for _, report_path in latest_runs.collect()]
    )
    renamed_maps = null_maps.replace(
        {"id": ID, "response": RESPONSE}, subset="column_name"
    )
    prev_null_frac = F.lag("null_frac").over(
        Window.partitionBy("dataset", "column_name").orderBy(tag)
    )
    report_names = latest_runs.withColumn(
        "report", F.substring_index("report", "/", -1)
    )
    return (
        report_names.join(renamed_maps, "report")
        .drop("report")
        .withColumn("prev_null_frac", prev_null_frac)
    )


def rows_without_id(exports: Iterable[ParsedExport]) -> DataFrame:
    return reduce(
        DataFrame.unionByName, (export.rows_without_id() for export in exports)
    )


def write_lake(
    tables: Mapping[str, Folded],
    keys: DataFrame,
    settings: Settings,
    fill_value: str | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the product keys, then each table joined with them. Return the stored tables and keys.

    Null categorical values are replaced with `fill_value`, if given, only after the shuffles, so that shuffled rows
    stay sparse.
    """
    keys = settings.storage.write(keys, settings.lake_path(KEYS))
    return _write_keyed(tables, keys, settings, fill_value), keys


def _write_keyed(
    tables: Mapping[str, Folded],
    keys: DataFrame,
    settings: Settings,
    fill_value: str | None,
) -> dict[str, DataFrame]:
    def write_dataset(dataset: str) -> DataFrame:
        table = tables[dataset]
        wide_df = table.with_rows(
            rebalance_for_write(join_keys(table.rows, keys), LAKE_PARTITIONS)
        ).unfold()
        if dataset == CATEGORICAL and fill_value is not None:
            wide_df = fill_categorical(wide_df, fill_value)
        return settings.storage.write(
            wide_df, settings.lake_path(dataset), LAKE_PARTITIONS, rebalance=False
        )

    stored_tables = run_concurrently(
        keys.sparkSession, *(partial(write_dataset, dataset) for dataset in tables)
    )
    return dict(zip(tables, stored_tables, strict=True))


def _compute_lake_null_map(
    tables: Mapping[str, Folded], keys: DataFrame, fill_value: str
) -> DataFrame:
    """Compute the null map of the `_write_keyed` output from the folded rows, to avoid scanning the wide tables."""
    keyed_tables = {
        dataset: table.with_rows(join_keys(table.rows, keys))
        for dataset, table in tables.items()
    }
    if categorical := keyed_tables.get(CATEGORICAL):
        keyed_tables[CATEGORICAL] = categorical.with_cells(
            F.array_repeat(F.lit(fill_value), len(categorical.names))
        )
    return folded_null_map(keyed_tables)


def read_lake(spark: SparkSession, settings: Settings) -> dict[str, DataFrame]:
    """Read the existing lake tables by name. With streaming ingestion, a table is absent until its first file arrives."""
    paths = {dataset: settings.lake_path(dataset) for dataset in DATASETS}
    existing_paths = {
        dataset: path for dataset, path in paths.items() if Files(spark).exists(path)
    }
    if not existing_paths:
        raise MissingInputs(f"No lake table under {settings.lake_dir}")
    return {
        dataset: settings.storage.read(spark, path).drop(INGEST_BATCH)
        for dataset, path in existing_paths.items()
    }


def build_lake_inventory(spark: SparkSession, settings: Settings) -> DataFrame:
    """Summarize each lake row as `dataset, id`, the key columns, `response` and the `filled_cells` count."""
    inventories = []
    for dataset, table in read_lake(spark, settings).items():
        folded = Folded.of(table)
        response = (
            F.col("response")
            if "response" in table.columns
            else F.lit(None).cast("int").alias("response")
        )
        n_filled = filled_cells(folded, settings.fill_word).alias("filled_cells")
        inventories.append(
            folded.rows.select(
                F.lit(dataset).alias("dataset"), "id", *KEY_COLUMNS, response, n_filled
            )
        )
    return reduce(DataFrame.unionByName, inventories)


def compute_size_metrics(
    tables: Mapping[str, DataFrame], row_counts: Mapping[str, int]
) -> dict[str, int]:
    """Return row and column counts per table (`rows_numeric`, `columns_numeric`, etc.), excluding key columns."""
    metrics = {}
    for dataset, table in tables.items():
        kind = dataset.removeprefix("train_")
        metrics |= {
            f"rows_{kind}": row_counts[dataset],
            f"columns_{kind}": len(set(table.columns) - set(KEY_COLUMNS)),
        }
    return metrics


def record_ingest(
    spark: SparkSession,
    settings: Settings,
    metrics: Mapping[str, int],
    details: Mapping[str, str] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append a run's metrics, parameters, tags and details (such as report paths) to the run log."""
    parameters = {
        "format": settings.format,
        "codec": settings.codec,
        "fill_word": settings.fill_word,
        "decimal_ticks": settings.decimal_ticks,
        "shuffle_partitions": spark.conf.get("spark.sql.shuffle.partitions"),
        **{f"tag.{name}": value for name, value in settings.tags.items()},
        **(details or {}),
    }
    path = join(settings.reports_path, "runs")
    return record_run(
        spark, path, settings.experiment, settings.run_name, parameters, metrics, run_id
    )
