"""Streams end at the same tables whatever the order of arrival, the batch borders and the stops."""

import os
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import plant
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    rows_moved,
    stopping_at,
)
from tickline.plans.ingest import QUARANTINE, ingest, read_lake
from tickline.queries import streams, streams_sql
from tickline.sources.append_table import AppendTable
from tickline.sources.files import Files
from tickline.sources.tables import CORRECTIONS, DATE, FEED, NUMERIC, LABELS
from tickline.streaming import corrections, landing, stations
from tickline.streaming.ingest import start_ingest_stream

# With each stream, the write of a marker file at which it is stopped: after some of the batch's data is stored.
STREAMS = {
    streams.stream_land_events: (streams_sql.LANDED_MESSAGES, 1),
    streams.stream_wide_to_events: (streams_sql.ENRICHED_DEDUPLICATED_EVENTS, 1),
    streams.stream_product_keys: (streams_sql.LIVE_PRODUCT_KEYS, 4),
    streams.stream_sequences: (streams_sql.LIVE_SEQUENCES, 3),
    streams.stream_stalled_products: (streams_sql.STALLED_PRODUCTS, 5),
    streams.stream_shift_load: (streams_sql.SHIFT_LOAD, 2),
    streams.stream_station_yield: (streams_sql.STATION_YIELD, 4),
}


def write_input_file(folder: Path, name: str, number: int, rows: pa.Table) -> None:
    """Add a file to a table. Each later one bears a time stamp that is a month older, as a delayed copy might."""
    file = folder / f"{name}.parquet" / f"{number}.parquet"
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, file)
    stamp = time.time() - number * 30 * 86_400
    os.utime(file, (stamp, stamp))


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_three_deliveries_and_a_stop_give_the_batch_result(spark, tmp_path, stream):
    statement, stop_at = STREAMS[stream]
    inbox = tmp_path / "inbox"
    tables = plant.make_edge_case_tables()
    for number in range(3):
        for name in (FEED, LABELS, DATE):
            write_input_file(inbox, name, number, tables[name][number::3])
        if number == 1:
            with pytest.raises(StreamingQueryException, match="Stop"), stopping_at(
                Files, "write_json", stop_at
            ):
                stream(spark, str(inbox), str(tmp_path / "lake"))
        else:
            result = stream(spark, str(inbox), str(tmp_path / "lake"))
    assert_matches_sql(result, statement, str(inbox))


@pytest.mark.parametrize(
    "stream",
    [streams.stream_wide_to_events, streams.stream_shift_load],
    ids=lambda s: s.__name__,
)
def test_compacted_keys_give_the_batch_result_after_a_stop(
    spark, tmp_path, monkeypatch, stream
):
    for module in (landing, stations):
        monkeypatch.setattr(
            module, "AppendTable", partial(AppendTable, merged_batches=(2,))
        )
    inbox = tmp_path / "inbox"
    tables = plant.make_edge_case_tables()
    for number in range(3):
        for name in (FEED, DATE):
            write_input_file(inbox, name, number, tables[name][number::3])
        if number == 2:
            with pytest.raises(StreamingQueryException, match="Stop"), stopping_at(
                Files, "write_json", 1
            ):
                stream(spark, str(inbox), str(tmp_path / "lake"))
        result = stream(spark, str(inbox), str(tmp_path / "lake"))
    assert any(tmp_path.rglob("batches=0_to_1"))
    assert_matches_sql(result, STREAMS[stream][0], str(inbox))


@pytest.mark.parametrize(
    "stream",
    [streams.stream_sequences, streams.stream_shift_load],
    ids=lambda s: s.__name__,
)
def test_a_small_batch_costs_no_more_after_a_long_history(spark, tmp_path, stream):
    def messages(first: int, end: int) -> pa.Table:
        columns = (
            "id AS event_id",
            "id div 4 AS id",
            "0 AS line",
            "int(id % 4) AS station",
            "id AS tick",
        )
        return (
            spark.range(first, end).selectExpr(*columns, "id AS arrival_tick").toArrow()
        )

    costs = []
    for history in (4_000, 40_000):
        folder = tmp_path / str(history)
        write_input_file(folder, FEED, 0, messages(50_002 - history, 50_002))
        stream(spark, str(folder), str(folder / "lake"))
        write_input_file(folder, FEED, 1, messages(50_000, 50_050))
        with rows_moved(spark) as moved:
            stream(spark, str(folder), str(folder / "lake"))
        costs.append((moved.read, moved.written))
    assert (
        all(long <= 1.1 * short for short, long in zip(*costs, strict=True))
        and moved.written < 500
    )


def test_corrections_reach_events_and_sequences_whatever_their_order_and_a_stop(
    spark, table, tmp_path
):
    dates = [(1, 5, 9), (1, 5, 9), (2, 5, None), (3, 5, 6), (4, 1, 2)]
    write_input_file(
        tmp_path,
        DATE,
        0,
        table("id bigint, l0_s1_d1 bigint, l1_s2_d2 bigint", *dates).toArrow(),
    )
    write_input_file(
        tmp_path, NUMERIC, 0, table("id bigint, response int", (1, 1), (5, 0)).toArrow()
    )
    columns = "correction_id bigint, id bigint, column_name string, tick bigint, issued_tick bigint"
    newer = [
        (1, 1, "l0_s1_d1", 20, 9),
        (2, 2, "l0_s1_d1", None, 9),
        (3, 3, "l1_s2_d2", 6, 9),
        (4, 1, "other", 1, 1),
    ]
    older = [
        (5, 2, "l0_s1_d1", 7, 1),
        (6, 3, "l1_s2_d2", 99, 1),
        (7, 5, "l1_s2_d2", 3, 1),
        newer[3],
    ]
    run = partial(
        streams.propagate_date_corrections, spark, str(tmp_path), str(tmp_path / "lake")
    )
    write_input_file(tmp_path, CORRECTIONS, 0, table(columns, *newer).toArrow())
    with pytest.raises(StreamingQueryException, match="Stop"), stopping_at(
        corrections, "_derived", 2
    ):
        run()
    write_input_file(tmp_path, CORRECTIONS, 1, table(columns, *older).toArrow())

    same = [(product, "same", [1, 1002], None) for product in (3, 4)]
    expected = [
        (1, "changed", [1002, 1], 1),
        (2, "deleted", None, None),
        *same,
        (5, "inserted", [1002], 0),
    ]
    assert_same_rows(
        run().selectExpr("id", "outcome", "slice(tokens, 1, length)", "response"),
        expected,
    )
    events = spark.read.parquet(str(tmp_path / "lake" / "events_long_enriched")).filter(
        "id NOT IN (3, 4)"
    )
    assert_same_rows(
        events.select("id", "rank", "tick", "dt_min"),
        [(1, 1, 9, 0.0), (1, 2, 20, 66.0), (5, 1, 3, 0.0)],
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "lake" / "quarantine" / "date_corrections")
        ).count()
        == 1
    )


def test_alerts_come_with_the_clock_and_go_with_an_event_or_a_verdict(
    spark, table, tmp_path
):
    def stalled_after(
        number: int,
        events: list[tuple[int, int]],
        verdicts: list[tuple[int, int | None]],
    ) -> set[int]:
        feed = table("id bigint, tick bigint", *events).selectExpr(
            "*", "0 AS line", "1 AS station"
        )
        write_input_file(tmp_path, FEED, number, feed.toArrow())
        write_input_file(
            tmp_path,
            LABELS,
            number,
            table("id bigint, response int", *verdicts).toArrow(),
        )
        alerts = streams.stream_stalled_products(
            spark, str(tmp_path), str(tmp_path / "lake")
        )
        return {alert.id for alert in alerts.collect()}

    assert stalled_after(0, [(1, 0), (2, 0), (3, 0), (4, 240)], []) == set()
    assert stalled_after(1, [(4, 241)], [(3, None)]) == {1, 2, 3}
    assert stalled_after(2, [(1, 200), (3, -5)], [(2, 0)]) == {3}


def test_files_in_any_order_give_the_batch_ingests_lake(spark, settings, tmp_path):
    raw = Path(settings.raw_dir)
    plant.write_csv_files(raw, [4, 2])
    start_ingest_stream(spark, settings).awaitTermination()
    plant.write_csv_files(raw, [6, 8, 7, 1])
    with pytest.raises(StreamingQueryException, match="Stop"), stopping_at(
        Files, "replace", 7
    ):
        start_ingest_stream(spark, settings).awaitTermination()
    plant.write_csv_files(raw, [3, 5])
    start_ingest_stream(spark, settings).awaitTermination()

    at_once = replace(settings, lake_dir=str(tmp_path / "at_once"))
    ingest(spark, at_once)
    for dataset, expected in read_lake(spark, at_once).items():
        streamed = read_lake(spark, settings)[dataset]
        assert_same_rows(
            streamed.select([f"`{name}`" for name in expected.columns]), expected
        )
    quarantines = [
        spark.read.parquet(lake.lake_path(QUARANTINE)).drop("batch")
        for lake in (settings, at_once)
    ]
    assert_same_rows(*quarantines)


def test_a_delivery_rewrites_only_the_batches_that_hold_its_products(spark, settings):
    def stored_after(number: int, line: str) -> set[Path]:
        Path(settings.raw_dir).mkdir(exist_ok=True)
        Path(settings.raw_dir, f"train_date_{number}.csv").write_text(
            f"Id,L0_S1_D1\n{line}\n"
        )
        start_ingest_stream(spark, settings).awaitTermination()
        return list_data_files(settings.lake_path(DATE))

    first = stored_after(0, "1,10")
    assert first < stored_after(1, "2,20")
    assert first < stored_after(2, "2,30")
    assert_same_rows(
        read_lake(spark, settings)[DATE].select("id", "n_events"),
        [(1, 1), (2, 2), (2, 2)],
    )
