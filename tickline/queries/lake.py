"""Queries for product keys, labels, missing values and corrections in the wide tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.analytics import table_audit
from tickline.config import Settings
from tickline.functions.expressions import array_sum, columns_to_array, quoted
from tickline.operators import keys, missing
from tickline.operators.labels import aggregate_labels
from tickline.operators.wide import KEY_COLUMNS, Folded, cell_columns
from tickline.parallel import run_concurrently
from tickline.plans import corrections, ingest
from tickline.plans.compaction import DailyEventTable
from tickline.sources.files import join
from tickline.sources.reports import report, write_null_map
from tickline.sources.tables import (
    CATEGORICAL,
    CORRECTIONS,
    DATE,
    FEED,
    LABELS,
    load,
    load_wide,
)
from tickline.sources.workspace import materialize, resolve_output_dir, get_shared_root


def product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's minimum line, minimum and maximum station, and event count.

    Returns one row per product: `id, line_key, station_first, station_last, n_events`. Duplicate rows are counted
    once. A product without ticks has 0 events and null keys.
    """
    return keys.product_keys(load(spark, data_dir, DATE))


def merge_product_keys(
    spark: SparkSession, data_dir: str, first_columns: int = 200
) -> DataFrame:
    """Split the date columns into two batches and merge their product keys, simulating an incremental load.

    Returns one row per product with a tick: `id, line_key, station_first, station_last, n_events, in_a, in_b`.
    `in_a` and `in_b` indicate which batches contain ticks for the product.
    """
    date_df = load(spark, data_dir, DATE)
    date_cols = [quoted(name) for name in cell_columns(date_df)]
    batches = [
        date_df.select("id", *cols)
        for cols in (date_cols[:first_columns], date_cols[first_columns:])
        if cols
    ]
    first_keys, *other_keys = (
        keys.product_keys(batch).filter("n_events > 0") for batch in batches
    )
    return keys.merge_keys(
        first_keys, other_keys[0] if other_keys else first_keys.limit(0)
    )


def fill_categorical(
    spark: SparkSession, data_dir: str, fill_word: str = missing.FILL_VALUE
) -> DataFrame:
    """Replace null categorical codes with `fill_word` and count the replacements in each row.

    Returns one row per input row, including duplicates: `id, codes, n_replaced`. Use
    `operators.missing.fill_categorical` for the same table in wide format.
    """
    df = load(spark, data_dir, CATEGORICAL)
    filled_df = missing.fill_categorical(
        df.withColumn("n_replaced", missing.count_null_strings(df)), fill_word
    )
    return filled_df.select(
        "id", columns_to_array(cell_columns(df), "string").alias("codes"), "n_replaced"
    )


def dedup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate labels by product and resolve conflicts.

    Returns one row per product: `id, response, n_rows, conflicting`. A product is labelled as failed if any of its
    labels is a failure.
    """
    return aggregate_labels(load(spark, data_dir, LABELS))


def null_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count missing values in every column of the three keyed tables and write a CSV report.

    Returns one row per table and column: `dataset, column_name, null_count, null_frac, row_count, raw_null_count`.
    NaN counts as missing. Imputed categorical codes do not, so only `raw_null_count` reflects their sparsity.
    """
    null_counts_df = materialize(
        table_audit.build_keyed_null_map(load_wide(spark, data_dir))
    )
    write_null_map(
        null_counts_df,
        join(resolve_output_dir(spark, out_dir, "null_map"), "null_map.csv"),
    )
    return null_counts_df


def lake_partition_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three wide tables to the lake and summarize the row distribution across partitions.

    Returns one row per table and partition: `dataset, line_key, station_last, n_rows, products, row_share`.
    Products without ticks go to the partition with null keys.
    """
    tables = load_wide(spark, data_dir)
    settings = Settings(lake_dir=resolve_output_dir(spark, out_dir, "lake"))
    folded_tables = {dataset: Folded.of(df) for dataset, df in tables.items()}
    lake_tables, _ = ingest.write_lake(
        folded_tables, keys.product_keys(tables[DATE]), settings
    )
    return table_audit.summarize_partitions(lake_tables)


def ingest_run_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    experiment: str = Settings.experiment,
    run_name: str = Settings.run_name,
) -> DataFrame:
    """Append row counts, column counts and key coverage to the run log and return this run's metrics.

    Returns one row per metric: `metric, metric_value`. The log in `reports/runs` also stores the timestamp, names
    and parameters of every run.
    """
    tables = load_wide(spark, data_dir)
    coverage_df = keys.compute_key_coverage(keys.product_keys(tables[DATE]))
    coverage_row, *row_counts = run_concurrently(
        spark, coverage_df.first, *(df.count for df in tables.values())
    )
    metrics = (
        ingest.compute_size_metrics(tables, dict(zip(tables, row_counts, strict=True)))
        | coverage_row.asDict()
    )
    # Unlike other outputs, the run log accumulates across runs, so all runs share its default directory.
    settings = Settings(
        lake_dir=str(out_dir or get_shared_root(spark)),
        experiment=experiment,
        run_name=run_name,
    )
    return ingest.record_ingest(spark, settings, metrics).select(
        "metric", "metric_value"
    )


def id_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are duplicated in or missing from a wide table, or have measurements without a date.

    Returns one row per inconsistent product: `id, rows_numeric, rows_categorical, rows_date, undated_stations`.
    An empty result means the check passed.
    """
    return table_audit.find_inconsistent_ids(*load_wide(spark, data_dir).values())


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns within each table that have identical values in every row.

    Returns one row per table and column: `dataset, column_name, representative, group_size`. Keeping only the
    representative columns loses no information.
    """
    return table_audit.duplicate_columns(load_wide(spark, data_dir))


def compact_event_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Write feed events partitioned by day, simulating daily loads, then compact each day into a few sorted files.

    Returns one row per day of the compacted table: `day_index, loads, n_files, n_events, products, tick_sum`.
    """
    settings = Settings(lake_dir=resolve_output_dir(spark, out_dir, "compacted"))
    event_table = DailyEventTable(spark, settings.lake_path("events_by_day"))
    event_table.overwrite_by_load(load(spark, data_dir, FEED))
    report(
        spark, settings.reports_path, "compaction", event_table.compact(rows_per_file)
    )
    return event_table.summary()


def upsert_date_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the date table, upsert late-arriving corrections, and summarize each stored product.

    Returns one row per product: `id, line_key, station_first, station_last, n_events, tick_sum, corrected`.
    Corrections with a null id or an unknown column are written to `quarantine/date_corrections`.
    """
    settings = Settings(lake_dir=resolve_output_dir(spark, out_dir, "corrected_dates"))
    corrections.write_date_table(load(spark, data_dir, DATE), settings)
    applied_df = corrections.apply_corrections(
        load(spark, data_dir, CORRECTIONS), settings
    )

    date_df = corrections.date_table(spark, settings).read()
    ticks = F.array_compact(columns_to_array(cell_columns(date_df), "bigint"))
    tick_sum = F.when(F.col("n_events") > 0, array_sum(ticks, "bigint"))
    corrected_ids_df = applied_df.select(
        "id", F.lit(True).alias("corrected")
    ).distinct()
    products_df = date_df.select("id", *KEY_COLUMNS, tick_sum.alias("tick_sum"))
    return products_df.join(corrected_ids_df, "id", "left").fillna(False, ["corrected"])
