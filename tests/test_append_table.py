"""Test that a streaming append table deduplicates by key and scans few directories regardless of batch count."""

from dataclasses import replace

import pytest

from tests.support import Stop, assert_same_rows, stopping_at
from tickline.sources.append_table import AppendTable
from tickline.sources.files import Files
from tickline.sources.lake import PARQUET, Storage

SCHEMA = "id bigint, value string, period bigint"


@pytest.fixture
def stored(spark, tmp_path):
    return AppendTable(
        spark, str(tmp_path / "seen events"), "id", merged_batches=(2, 4)
    )


@pytest.fixture
def rows(table):
    return lambda *ids: table(
        SCHEMA, *((id_, f"row {id_}", id_ % 2 - 1) for id_ in ids)
    )


def test_deduplicates_against_largest_merged_key_indexes_and_latest_batch(stored, rows):
    for batch_id in range(7):
        assert_same_rows(
            stored.add_new(rows(*range(2 * batch_id + 2)), batch_id),
            rows(2 * batch_id, 2 * batch_id + 1),
        )
    assert_same_rows(stored.read(), rows(*range(14)).drop("period"))

    existing_keys_df = stored.earlier(rows(1), 7)
    assert_same_rows(existing_keys_df, rows(*range(1, 14, 2)).drop("value"))
    scanned_dirs = sorted(
        "/".join(file.split("/")[-3:-1]) for file in existing_keys_df.inputFiles()
    )
    assert scanned_dirs == [
        "batches=0_to_3/period=0",
        "batches=4_to_5/period=0",
        "period=0/batch=6",
    ]


@pytest.mark.parametrize(
    "storage", [PARQUET, Storage("orc", "snappy")], ids=["parquet", "orc"]
)
def test_backfills_missing_key_indexes_despite_empty_batches_and_interruption(
    stored, rows, storage
):
    stored = replace(stored, storage=storage)
    for batch_id, ids in enumerate([(), (), (1, 2), (3,)]):
        stored.append(rows(*ids), batch_id)
    with pytest.raises(Stop), stopping_at(Files, "write_json", 3):
        stored.add_new(rows(1, 2, 3, 4), 4)
    for _ in range(2):
        assert_same_rows(stored.add_new(rows(1, 2, 3, 4), 4), rows(4))
    assert stored.add_new(rows(), 5).isEmpty()
    assert_same_rows(stored.read(), rows(1, 2, 3, 4).drop("period"))
