"""Test that compaction preserves all events, writes the minimum number of sorted files and is resumable."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import Stop, list_data_files, rows_of, stopping_at
from tickline.plans.compaction import DailyEventTable
from tickline.sources.lake import Storage

FEED_SCHEMA = "event_id bigint, id bigint, line int, station int, tick bigint, arrival_tick bigint"


def test_compaction_resumes_after_interruption_and_is_idempotent(
    spark, table, tmp_path
):
    late_rows = [
        (n, n * 7 % 5, 0, 1, n * 13 % 480 - 240, n % 4 * 240) for n in range(60)
    ]
    events = DailyEventTable(spark, str(tmp_path / "events"))
    events.overwrite_by_load(
        table(
            FEED_SCHEMA,
            *late_rows,
            late_rows[0],
            (99, 1, 0, 1, 500, 500),
            (98, None, 0, 1, 1, 1),
        )
    )
    rows_before = rows_of(events.read())
    compact_day_files = list_data_files(f"{events.path}/day_index=2")
    assert (len(rows_before), len(list_data_files(events.path))) == (61, 9)

    with pytest.raises(Stop), stopping_at(Storage, "replace_partitions", 1):
        events.compact(rows_per_file=7)
    # An interrupted overwrite can leave a day partition without its original files.
    for file in list_data_files(f"{events.path}/day_index=0"):
        file.unlink()
    events.compact(rows_per_file=7)
    assert (
        rows_of(events.read()) == rows_before
        and list_data_files(f"{events.path}/day_index=2") == compact_day_files
    )
    for day_dir in Path(events.path).glob("day_index=*"):
        parts = (
            pq.ParquetFile(file).read(["id", "tick", "event_id"]).to_pylist()
            for file in list_data_files(day_dir)
        )
        files = sorted(
            [(row["id"], row["tick"], row["event_id"]) for row in part]
            for part in parts
        )
        keys = sum(files, [])
        assert (
            keys == sorted(keys)
            and len(files) == math.ceil(len(keys) / 7)
            and max(map(len, files)) <= 7
        )

    files = list_data_files(events.path)
    assert events.compact(7) == {
        "files_before": len(files),
        "files_after": len(files),
        "days_rewritten": 0,
    }
    assert list_data_files(events.path) == files
