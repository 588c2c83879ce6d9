"""Streaming ingest: upsert CSV files into the keyed lake tables as they arrive, in any order.

Every delivery has rows for nearly all lake partitions. To avoid rewriting them, each batch writes to its own
subdirectory within each partition. Existing files are rewritten only if they contain a product that reappears.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.config import Settings
from tickline.functions.expressions import enable_case_sensitivity_if_needed
from tickline.functions.stations import LAX_DATE_COLUMN_PATTERN
from tickline.operators.keys import merge_keys, aggregate_product_keys, join_keys
from tickline.operators.missing import fill_categorical
from tickline.operators.wide import KEY_COLUMNS, Folded, cell_columns
from tickline.parallel import run_concurrently
from tickline.plans.ingest import (
    INGEST_BATCH,
    KEYS_SCHEMA,
    KEYS,
    QUARANTINE,
    open_delivery,
    rows_without_id,
)
from tickline.sources.exports import LISTING_OPTIONS, listed_exports
from tickline.sources.keyed_table import KeyedTable
from tickline.sources.lake import LAKE_PARTITIONS
from tickline.sources.tables import (
    CATEGORICAL,
    DATASETS,
    DATE,
    NO_FILE_AGE_LIMIT_OPTIONS,
    create_small_dataframe,
)
from tickline.streaming.runner import on_batches

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_ingest_stream(
    spark: SparkSession,
    settings: Settings,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> StreamingQuery:
    """Monitor `raw_dir` and keep the lake equivalent to a batch ingest of all files received so far.

    The stream only lists new files, once each. Each file is then parsed using its own header, which a
    fixed-schema stream cannot do. Files must be added atomically, for example by a rename.
    """
    settings.require("raw_dir", "lake_dir")
    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch,
        **LISTING_OPTIONS,
        **NO_FILE_AGE_LIMIT_OPTIONS,
    )
    new_files = reader.load(settings.raw_dir).drop("content")
    return on_batches(
        new_files, partial(_ingest_batch, spark, settings), "ingest", settings, every
    )


def _ingest_batch(
    spark: SparkSession, settings: Settings, listing: DataFrame, number: int
) -> None:
    files = listed_exports(listing, settings.raw_dir)
    if not files:
        return
    delivery = open_delivery(spark, settings, files)
    exports = run_concurrently(
        spark, *(partial(delivery.parsed, dataset) for dataset in delivery.datasets)
    )
    incoming = {export.dataset: export.folded() for export in exports}

    def update_lake() -> None:
        keys = _update_keys(spark, settings, incoming.get(DATE), number)
        run_concurrently(
            spark,
            *(
                partial(_upsert, settings, name, incoming.get(name), keys, number)
                for name in DATASETS
            ),
        )

    quarantine_path = settings.lake_path(f"{QUARANTINE}/batch={number}")
    run_concurrently(
        spark,
        update_lake,
        lambda: settings.storage.write(rows_without_id(exports), quarantine_path),
    )
    delivery.free()


def _update_keys(
    spark: SparkSession, settings: Settings, folded_dates: Folded | None, number: int
) -> DataFrame:
    """Upsert the product keys and return all of them, each with the `batch` that last changed it."""
    table = KeyedTable(
        spark, settings.lake_path(KEYS), ["id"], ["batch"], settings.storage
    )
    if folded_dates is not None:
        new_keys = aggregate_product_keys(folded_dates, LAX_DATE_COLUMN_PATTERN)

        def merge_with_existing(existing: DataFrame | None) -> DataFrame:
            all_keys = new_keys if existing is None else merge_keys(existing, new_keys)
            return all_keys.selectExpr("id", *KEY_COLUMNS, f"{number}L AS batch")

        table.update(folded_dates.rows, merge_with_existing, number)
    return (
        table.read()
        if table.exists
        else create_small_dataframe(spark, [], f"{KEYS_SCHEMA}, batch bigint")
    )


def _upsert(
    settings: Settings,
    dataset: str,
    arrived: Folded | None,
    keys: DataFrame,
    number: int,
) -> None:
    """Insert a dataset's new rows and rewrite existing rows whose keys changed in this batch."""
    partition_columns = [*LAKE_PARTITIONS, INGEST_BATCH]
    table = KeyedTable(
        keys.sparkSession,
        settings.lake_path(dataset),
        ["id"],
        partition_columns,
        settings.storage,
    )
    batch_column = F.lit(number).cast("long")
    new_parts = (
        []
        if arrived is None
        else [arrived.with_rows(arrived.rows.withColumn(INGEST_BATCH, batch_column))]
    )

    def merge_with_existing(existing: DataFrame | None) -> DataFrame:
        # Rebalance: if the keys join could reuse the lookup's partitioning, Spark wouldn't split a skewed id in either.
        existing_parts = (
            []
            if existing is None
            else [
                Folded.of(existing.hint("rebalance").drop(*KEY_COLUMNS), INGEST_BATCH)
            ]
        )
        enable_case_sensitivity_if_needed(
            keys.sparkSession,
            (name for part in existing_parts + new_parts for name in part.names),
        )
        keyed_parts = (
            part.with_rows(join_keys(part.rows, keys)).unfold()
            for part in existing_parts + new_parts
        )
        rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), keyed_parts
        )
        return (
            fill_categorical(rows, settings.fill_word)
            if dataset == CATEGORICAL
            else rows
        )

    if new_parts or table.exists:
        table.update(
            _get_affected_ids(table, arrived, keys.filter(f"batch = {number}")),
            merge_with_existing,
            number,
        )


def _get_affected_ids(
    table: KeyedTable, arrived: Folded | None, changed_keys: DataFrame
) -> DataFrame:
    ids = changed_keys.select("id")
    if arrived is not None:
        ids = ids.union(arrived.rows.select("id"))
        table.complete()
        if (
            table.exists
            and arrived.cell_type == "string"
            and set(arrived.names) - set(cell_columns(table.read()))
        ):
            # New columns must be backfilled with the fill value in every existing row.
            ids = ids.union(table.read().select("id"))
    return ids
