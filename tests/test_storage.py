"""Test table overwrites, upsert recovery after a failure at any step, and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    rows_moved,
    stopping_at,
)
from tickline.sources.files import Files
from tickline.sources.keyed_table import KeyedTable
from tickline.sources.lake import PARQUET, Storage
from tickline.sources.reports import record_run
from tickline.sources.workspace import (
    IterativeMaterializer,
    materialize,
    get_shared_root,
)

SCHEMA = "id bigint, value string, part int"
INITIAL_ROWS = [
    (1, "stays", 0),
    (2, "old", 1),
    (3, "moves", None),
    (4, "beside", 1),
    (6, "goes", 3),
]
UPSERT_ROWS = [(2, "new", 1), (3, "moved", 2), (5, "added", 2)]
EXPECTED_ROWS = [INITIAL_ROWS[0], INITIAL_ROWS[3], *UPSERT_ROWS]


@pytest.fixture
def keyed(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "table"), ["id"], ["part"])
    keyed_table.upsert(table(SCHEMA, *INITIAL_ROWS), version=0)
    return keyed_table


def apply_changes(keyed_table, table):
    keyed_table.upsert(
        table(SCHEMA, *UPSERT_ROWS), version=1, remove=table("id bigint", (6,))
    )


def test_upsert_moves_rows_without_rewriting_unaffected_partitions(spark, table, keyed):
    files_before = list_data_files(f"{keyed.path}/part=0")
    apply_changes(keyed, table)
    assert_same_rows(spark.read.parquet(keyed.path), EXPECTED_ROWS)
    assert list_data_files(f"{keyed.path}/part=0") == files_before


def test_key_lookup_reads_full_rows_only_from_matching_files(table, keyed):
    matched_df = keyed.rows_of(table("id bigint", (2,), (2,), (3,), (99,)))
    assert_same_rows(matched_df, INITIAL_ROWS[1:3])
    assert_same_rows(keyed.rows_of(table("id bigint", (99,))), [])
    for file in list_data_files(f"{keyed.path}/part=0"):
        file.write_bytes(b"made-up damage")
    assert_same_rows(matched_df.select("value"), [("old",), ("moves",)])


def test_upsert_skips_already_applied_version(table, keyed):
    keyed.upsert(table(SCHEMA, *UPSERT_ROWS), version=0)
    assert_same_rows(keyed.read(), INITIAL_ROWS)


def test_upsert_rewrites_only_affected_files_and_writes_rows_once(
    spark, table, tmp_path
):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "a new table"), ["id"], ["part"], rows_per_file=10
    )
    keyed_table.overwrite(table(SCHEMA, *((n, "old", 0) for n in range(50))))
    contents_before = {
        file: file.read_bytes() for file in list_data_files(keyed_table.path)
    }
    with rows_moved(spark) as metrics:
        keyed_table.upsert(table(SCHEMA, (23, "new", 0)))
    assert metrics.written == 10 and list_data_files(keyed_table.path) == set(
        contents_before
    )
    assert (
        sum(file.read_bytes() != content for file, content in contents_before.items())
        == 1
    )
    assert_same_rows(
        keyed_table.read(), [(n, "new" if n == 23 else "old", 0) for n in range(50)]
    )


def test_upsert_reuses_emptied_file(table, keyed):
    apply_changes(keyed, table)
    files_before = list_data_files(keyed.path)
    keyed.upsert(table(SCHEMA, (7, "late", 3)))
    assert list_data_files(keyed.path) == files_before
    assert_same_rows(keyed.read(), [*EXPECTED_ROWS, (7, "late", 3)])


@pytest.mark.parametrize(
    ("owner", "method", "call"),
    [
        (Storage, "_save", 1),
        (Storage, "_save", 2),
        (Files, "copy", 2),
        *((Files, "replace", n) for n in range(1, 8)),
    ],
)
def test_interrupted_upsert_can_be_retried(spark, table, keyed, owner, method, call):
    with pytest.raises(Stop), stopping_at(owner, method, call):
        apply_changes(keyed, table)
    assert_same_rows(keyed.read(), EXPECTED_ROWS if keyed.version else INITIAL_ROWS)
    apply_changes(keyed, table)
    assert_same_rows(spark.read.parquet(keyed.path), EXPECTED_ROWS)


def test_file_corrupted_during_replace_is_recovered_from_journal(spark, table, keyed):
    with pytest.raises(Stop), stopping_at(KeyedTable, "complete", 2):
        apply_changes(keyed, table)
    for file in list_data_files(f"{keyed.path}/part=1"):
        file.write_bytes(b"made-up damage")
    files_before = list_data_files(keyed.path)
    assert_same_rows(keyed.read(), EXPECTED_ROWS)
    assert list_data_files(keyed.path) == files_before
    keyed.complete()
    assert_same_rows(spark.read.parquet(keyed.path), EXPECTED_ROWS)


def test_iterative_materializer_keeps_only_latest_result(spark):
    materializer = IterativeMaterializer()
    first_df = materializer.store(spark.range(3))
    second_df = materializer.store(first_df.filter("id > 0"))
    assert (
        not Path(urlparse(first_df.inputFiles()[0]).path).parent.exists()
        and second_df.count() == 2
    )


def test_read_json_recovers_from_interrupted_rename_and_ignores_truncated_temp_file(
    spark, tmp_path
):
    with pytest.raises(Stop), stopping_at(Files, "_publish_draft", 1):
        Files(spark).write_json(str(tmp_path / "whole.json"), {"version": 3})
    (tmp_path / ".cut.json.draft").write_text('{"versi')
    assert Files(spark).read_json(str(tmp_path / "whole.json")) == {"version": 3}
    assert Files(spark).read_json(str(tmp_path / "cut.json")) is None


def test_markers_are_replaced_when_rename_cannot_overwrite(spark, tmp_path):
    fs = Files(spark)
    path = str(tmp_path / "marker.json")
    fs._conf.unset("fs.AbstractFileSystem.file.impl")
    for version in (1, 2):
        fs.write_json(path, {"version": version})
        assert fs.read_json(path) == {"version": version}


@pytest.mark.parametrize(
    "storage", [PARQUET, Storage("orc", "snappy")], ids=["parquet", "orc"]
)
def test_overwrite_drops_old_partitions_and_keeps_key_types(
    spark, spark_conf, table, tmp_path, storage
):
    spark_conf({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    storage.write(table(SCHEMA, *INITIAL_ROWS), str(tmp_path / "t"), ["part"])
    storage.write(table(SCHEMA, (9, "only", None)), str(tmp_path / "t"), ["part"])
    stored_df = storage.read(spark, str(tmp_path / "t"))
    assert dict(stored_df.dtypes)["part"] == "int"
    assert_same_rows(stored_df, [(9, "only", None)])
    assert all(
        file.name.endswith(f".{storage.codec}.{storage.format}")
        for file in list_data_files(str(tmp_path))
    )


def test_record_run_preserves_previous_runs(spark, tmp_path):
    record_run(spark, str(tmp_path), "trial", "nightly", {"codec": "zstd"}, {"rows": 1})
    second_run_df = record_run(
        spark, str(tmp_path), "trial", "nightly", {"codec": "none"}, {"rows": 2}
    )
    assert_same_rows(
        second_run_df.selectExpr("parameters.codec", "metric", "metric_value"),
        [("none", "rows", 2)],
    )
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_materialize_writes_to_session_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )
    assert Path(get_shared_root(spark)).is_dir()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
