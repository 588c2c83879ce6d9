"""Corrections and refreshes produce the same table when rerun, interrupted or split into incremental loads."""

from dataclasses import replace

import pytest

from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    stopping_at,
)
from tickline.operators.packing import SEQUENCE_COLUMNS
from tickline.plans import corrections
from tickline.plans.feed import refresh_sequences, write_feed_sequences
from tickline.queries.sequences_sql import PACKED_FEED
from tickline.sources.files import Files
from tickline.sources.keyed_table import KeyedTable
from tickline.sources.tables import DATE, FEED, LABELS, load

FEED_SCHEMA = "event_id bigint, id bigint, line int, station int, tick bigint, arrival_tick bigint"
CORRECTIONS_SCHEMA = "correction_id bigint, id bigint, column_name string, tick bigint, issued_tick bigint"
LABELS_SCHEMA = "id bigint, response int, arrival_tick bigint"


def test_corrections_update_insert_and_clear_idempotently(spark, table, settings):
    date = table(
        "id bigint, l0_s1_d1 bigint, l2_s7_d2 bigint", (1, 5, None), (2, None, 6)
    )
    corrections.write_date_table(date, settings)
    corrections_df = table(
        CORRECTIONS_SCHEMA,
        (9, 1, "l2_s7_d2", 10, 1),
        (1, 1, "l2_s7_d2", 11, 2),
        (2, 1, "l2_s7_d2", 12, 2),
        (3, 2, "l2_s7_d2", None, 1),
        (4, 3, "l0_s1_d1", None, 1),
        (5, None, "l0_s1_d1", 1, 1),
        (6, 4, "L0_S1_D1", 1, 1),
        (7, 4, "n_events", 1, 1),
    )
    with pytest.raises(Stop), stopping_at(Files, "copy", 1):
        corrections.apply_corrections(corrections_df, settings)
    for _ in range(2):
        corrections.apply_corrections(corrections_df, settings)
        stored = spark.read.parquet(settings.lake_path(DATE)).select(
            "id", "l0_s1_d1", "l2_s7_d2", "station_last"
        )
        assert_same_rows(
            stored, [(1, 5, 12, 7), (2, None, None, None), (3, None, None, None)]
        )
    quarantine = spark.read.parquet(settings.lake_path(corrections.QUARANTINE)).select(
        "correction_id", "reason"
    )
    assert_same_rows(
        quarantine, [(5, "no_id"), (6, "unknown_column"), (7, "unknown_column")]
    )


def test_stale_correction_is_ignored_and_quarantine_accumulates_across_batches(
    spark, table, settings
):
    corrections.write_date_table(
        table("id bigint, l0_s1_d1 bigint, l0_s1_d2 bigint", (1, 5, 5)), settings
    )
    newer = [(1, 1, "l0_s1_d1", None, 20), (2, None, "l0_s1_d1", 1, 1)]
    older = [
        (3, 1, "l0_s1_d1", 7, 10),
        (4, 1, "l0_s1_d2", 8, 10),
        (5, 1, "other", 1, 1),
        newer[1],
    ]
    for batch in (newer, older):
        corrections.apply_corrections(table(CORRECTIONS_SCHEMA, *batch), settings)
    assert_same_rows(
        corrections.date_table(spark, settings).read().select("l0_s1_d1", "l0_s1_d2"),
        [(None, 8)],
    )
    assert_same_rows(
        corrections.quarantine_table(spark, settings).read().select("correction_id"),
        [(2,), (5,)],
    )


def test_rows_at_feed_watermark_and_below_label_watermark_are_merged_once(
    table, settings, caplog
):
    first_load = [(1, 1, 0, 1, 5, 90), (2, 1, 0, 2, 6, 100)]
    batches = [
        (first_load, [(1, 0, 500)]),
        ([first_load[1], (3, 1, 0, 3, 4, 100), (4, 2, 0, 1, 9, 100)], [(1, 1, 500)]),
        ([(5, 3, 0, 1, 9, 200)], []),
        ([(6, 1, 0, 4, 7, 300), first_load[0]], [(2, 0, 501)]),
    ]
    messages, label_rows = [], []
    for new_messages, new_label_rows in batches:
        messages = messages + new_messages
        label_rows = label_rows + new_label_rows
        feed = table(FEED_SCHEMA, *messages)
        labels = table(LABELS_SCHEMA, *label_rows)
        full_rebuild = write_feed_sequences(
            feed, labels, replace(settings, sequence_dir=settings.raw_dir)
        )
        assert_same_rows(
            refresh_sequences(feed, labels, settings).select(full_rebuild.columns),
            full_rebuild,
        )
    warnings = [
        record.getMessage()
        for record in caplog.records
        if record.levelname == "WARNING"
    ]
    assert warnings == ["refresh: rows_below_marks=1"]


def test_backfill_below_watermarks_is_merged_without_rewriting_other_partitions(
    table, settings
):
    messages = [
        (1, 1, 0, 1, 5, 10),
        (2, 2, 0, 1, 5, 5000),
        (3, 2, 0, 2, 6, 5100),
        (4, 3, 0, 1, 7, 6000),
    ]
    label_rows = [(1, 0, 20), (2, 0, 7000)]
    refresh_sequences(
        table(FEED_SCHEMA, *messages), table(LABELS_SCHEMA, *label_rows), settings
    )
    initial_mtimes = {
        path: path.stat().st_mtime_ns
        for path in list_data_files(f"{settings.sequences_path}/period=0")
    }

    feed = table(
        FEED_SCHEMA,
        *messages,
        messages[1],
        (5, 2, 0, 3, 1, 5001),
        (6, 4, 0, 1, 9, 5500),
    )
    labels = table(LABELS_SCHEMA, *label_rows, (3, 1, 6500))
    full_rebuild = write_feed_sequences(
        feed, labels, replace(settings, sequence_dir=settings.raw_dir)
    )
    for before in (5050, None):
        assert_same_rows(
            refresh_sequences(feed, labels, settings, before).select(
                full_rebuild.columns
            ),
            full_rebuild,
        )
    assert initial_mtimes and initial_mtimes == {
        path: path.stat().st_mtime_ns for path in initial_mtimes
    }


def test_backfill_is_rejected_when_feed_history_is_incomplete(table, settings):
    messages = [(1, 1, 0, 1, 5, 10), (2, 1, 0, 2, 6, 500)]
    labels = table(LABELS_SCHEMA)
    refresh_sequences(table(FEED_SCHEMA, *messages), labels, settings)
    with pytest.raises(ValueError, match="whole feed"):
        refresh_sequences(
            table(FEED_SCHEMA, messages[1], (3, 1, 0, 3, 7, 200)), labels, settings
        )
    stored = refresh_sequences(
        table(FEED_SCHEMA, messages[1], (3, 1, 0, 3, 7, 600)), labels, settings
    )
    assert_same_rows(stored.select("id", "tokens"), [(1, [1, 2, 3, 0])])


def test_incremental_refreshes_match_full_rebuild_after_interruption(
    spark, odd_plant, settings
):
    feed = load(spark, odd_plant, FEED)
    labels = load(spark, odd_plant, LABELS)
    settings = replace(settings, max_length=64)
    for before in (-10_000, 60, 1700):
        refresh_sequences(feed, labels, settings, before)
    with pytest.raises(Stop), stopping_at(KeyedTable, "complete", 2):
        refresh_sequences(feed, labels, settings)
    for _ in range(2):
        stored = refresh_sequences(feed, labels, settings)
        assert_matches_sql(
            stored.select(*SEQUENCE_COLUMNS, "response"), PACKED_FEED, odd_plant
        )


def test_refresh_does_not_rewrite_unaffected_partitions(table, settings):
    first_load = [(1, 1, 0, 1, 5, 5), (2, 2, 0, 1, 5000, 5000)]
    feed = table(
        FEED_SCHEMA, *first_load, (3, 2, 0, 2, 4000, 9000), (4, 3, 0, 1, 9, 9000)
    )
    labels = table(LABELS_SCHEMA, (3, 1, 10))
    refresh_sequences(feed, labels, settings, before=6000)
    initial_files = list_data_files(f"{settings.sequences_path}/period=0")
    stored = refresh_sequences(feed, labels, settings).select(
        "id", "tokens", "response"
    )
    assert_same_rows(
        stored, [(1, [1, 0, 0, 0], None), (2, [2, 1, 0, 0], None), (3, [1, 0, 0, 0], 1)]
    )
    assert (
        initial_files
        and list_data_files(f"{settings.sequences_path}/period=0") == initial_files
    )
