"""End-to-end tests for the four-stage CSV-to-sequences pipeline: outputs, reports, settings and restarts."""

import csv
import json
from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader

from tests import plant
from tests.support import Stop, assert_same_rows, list_data_files, stopping_at
from tickline.__main__ import main
from tickline.config import BadSettings, Settings
from tickline.functions.stations import NoDateColumns
from tickline.operators import missing
from tickline.plans import sequences
from tickline.plans.full_run import run_stages
from tickline.plans.ingest import (
    ingest,
    ingest_deliveries,
    build_lake_inventory,
    read_null_map_history,
    read_lake,
)
from tickline.sources.lake import MissingInputs
from tickline.sources.reports import read_null_maps
from tickline.sources.tables import CATEGORICAL, DATE
from tickline.streaming.ingest import start_ingest_stream

# Expected (id, length_orig, tokens, dt, response) rows for the synthetic plant exports.
EXPECTED_SEQUENCES = [
    (1, 6, [1002, 0, 0, 1002], [0.0, 36.0, 0.0, 0.0], 0),
    (2, 2, [0, 3030, 0, 0], [0.0, 6.0, 0.0, 0.0], 1),
    (4, 2, [1002, 0, 0, 0], [0.0, 4248.0, 0.0, 0.0], None),
    (9, 1, [0, 0, 0, 0], [0.0, 0.0, 0.0, 0.0], None),
]


@pytest.fixture(autouse=True)
def exports(settings):
    plant.write_csv_files(Path(settings.raw_dir))


def read_sequences(spark, settings):
    return spark.read.parquet(settings.sequences_path).select(
        "id", "length_orig", "tokens", "dt", "response"
    )


def test_full_run_writes_tables_and_reports(spark, settings):
    checks = run_stages(spark, replace(settings, fill_word="?", tags={"site": "north"}))
    assert_same_rows(read_sequences(spark, settings), EXPECTED_SEQUENCES)
    assert checks["events"] == {
        "wide_cells": 11,
        "unreadable_cells": 6,
        "events": 11,
        "any_falling_tick": False,
    }
    assert checks["features"] == {
        "source_rows": 11,
        "destination_rows": 11,
        "any_negative_dt": False,
    }
    assert (
        checks["pack"].items()
        >= {"sequences": 4, "truncated_pct": 25.0, "wrong_length": 0}.items()
    )
    expected_counts = {
        "rows_date": 9,
        "ids_total": 6,
        "ids_with_events": 4,
        "rows_quarantined": 7,
    }
    assert checks["ingest"].items() >= expected_counts.items()

    # Product 2's partition keys aggregate two rows and include columns that match only the lax naming pattern.
    categorical_df = read_lake(spark, settings)[CATEGORICAL].filter("id IN (2, 3)")
    expected = [(2, " K1 ", "UNK", "?", 0, 4), (3, 'say "hi"', "?", "?", None, 0)]
    assert_same_rows(categorical_df.drop("line_key", "station_last"), expected)
    assert Path(
        settings.lake_path(CATEGORICAL), "line_key=0", "station_last=41"
    ).is_dir()
    assert_same_rows(
        build_lake_inventory(spark, settings).filter("id = 7"),
        [("train_numeric", 7, *[None] * 5, 1)],
    )

    parameters = spark.read.parquet(f"{settings.reports_path}/runs").first().parameters
    (null_map_file,) = list_data_files(parameters["report.null_map"])
    null_map = csv.DictReader(null_map_file.read_text().splitlines())
    sort_keys = [
        (row["dataset"], -float(row["null_frac"]), row["column_name"])
        for row in null_map
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 8 + 8 + 11
    assert (
        parameters.items()
        >= {"codec": "zstd", "fill_word": "?", "tag.site": "north"}.items()
    )


def test_full_run_parses_each_file_once_and_respects_output_file_counts(
    spark, settings
):
    sharded = replace(settings, event_files=1, enriched_files=2, sequence_files=2)
    with mock.patch.object(
        DataFrameReader, "text", autospec=True, side_effect=DataFrameReader.text
    ) as text_spy:
        run_stages(spark, sharded)
    # Each file is scanned twice: once to find the header and once to parse the rows.
    assert set(
        Counter(
            path for call in text_spy.call_args_list for path in call.args[1]
        ).values()
    ) == {2}
    paths = (sharded.events_path, sharded.enriched_path, sharded.sequences_path)
    assert [len(list_data_files(path)) for path in paths] == [1, 2, 2]
    assert_same_rows(
        *(
            spark.read.parquet(path).select("id", "shard").distinct()
            for path in paths[1:]
        )
    )

    run_stages(spark, replace(sharded, sequence_files=1))
    assert len(list_data_files(sharded.sequences_path)) == 1
    assert_same_rows(read_sequences(spark, sharded), EXPECTED_SEQUENCES)


def test_reported_null_map_matches_lake_tables(spark, settings):
    ingest(spark, settings)
    path = (
        spark.read.parquet(f"{settings.reports_path}/runs")
        .first()
        .parameters["report.null_map"]
    )
    assert_same_rows(
        read_null_maps(spark, [path]).drop("report"),
        missing.null_map(read_lake(spark, settings)),
    )


def test_null_map_is_retained_for_each_run(spark, settings, tmp_path):
    def write_delivery(delivery: int, *lines: str) -> dict[int, str]:
        (tmp_path / str(delivery)).mkdir(exist_ok=True)
        (tmp_path / str(delivery) / "train_numeric.csv").write_text(
            "\n".join(["Id,F0", *lines])
        )
        return {delivery: str(tmp_path / str(delivery))}

    ingest_deliveries(
        spark,
        settings,
        write_delivery(1, "1,") | write_delivery(2, "1,NaN", "2,1", "3,1", "4,1"),
    )
    ingest_deliveries(spark, settings, write_delivery(1, "1,", "2,5"))
    assert len(list_data_files(f"{settings.reports_path}/null_maps")) == 3
    history_df = read_null_map_history(spark, settings).drop("dataset")
    assert_same_rows(
        history_df.filter("column_name = 'F0'"),
        [(1, "F0", 1, 0.5, 2, None), (2, "F0", 1, 0.25, 4, 0.5)],
    )
    assert history_df.filter("column_name = 'Id'").count() == 2


def test_column_names_are_case_sensitive_regardless_of_session_config(
    spark, spark_conf, settings, tmp_path
):
    Path(settings.raw_dir, "train_date_lower.csv").write_text("Id,l0_s0_d1\n50,7\n")
    streaming = replace(settings, lake_dir=str(tmp_path / "streamed"))
    jobs = {
        settings.lake_dir: run_stages,
        streaming.lake_dir: lambda *args: start_ingest_stream(*args).awaitTermination(),
    }
    for job_settings in (settings, streaming):
        spark_conf({"spark.sql.caseSensitive": False})
        jobs[job_settings.lake_dir](spark, job_settings)
        spark_conf({"spark.sql.caseSensitive": False})
        assert_same_rows(
            read_lake(spark, job_settings)[DATE]
            .filter("id = 50")
            .select("L0_S0_D1", "l0_s0_d1"),
            [(None, 7)],
        )


def test_restart_reruns_only_incomplete_or_stale_stages(spark, settings):
    # Interrupt the features stage after it writes its table but before it validates the output.
    with pytest.raises(Stop), stopping_at(sequences, "report", 2):
        run_stages(spark, settings)
    event_files = list_data_files(settings.events_path)
    incomplete_files = list_data_files(settings.enriched_path)
    with pytest.raises(MissingInputs, match="must finish first: features"):
        run_stages(spark, settings, ["pack"])

    checks = run_stages(spark, settings)
    assert_same_rows(read_sequences(spark, settings), EXPECTED_SEQUENCES)
    assert list_data_files(settings.events_path) == event_files
    assert not list_data_files(settings.enriched_path) & incomplete_files

    lake_files = list_data_files(settings.lake_dir)
    assert run_stages(spark, settings) == checks
    assert list_data_files(settings.lake_dir) == lake_files

    run_stages(spark, replace(settings, minutes_per_tick=1))
    assert read_sequences(spark, settings).filter("id = 2").first().dt == [
        0.0,
        1.0,
        0.0,
        0.0,
    ]
    assert list_data_files(settings.events_path) == event_files

    Path(settings.raw_dir, "train_date_late.csv").write_text("Id,L0_S1000_D1\n50,1\n")
    assert (
        run_stages(spark, settings)["pack"].items()
        >= {"sequences": 5, "colliding_stations": [[0, 1000]]}.items()
    )


def test_table_without_success_marker_is_rejected_and_rebuilt(spark, settings):
    run_stages(spark, settings, ["events"])
    # Simulate another writer being interrupted while committing its files.
    Path(settings.events_path, "_SUCCESS").unlink()
    incomplete_files = list_data_files(settings.events_path)
    with pytest.raises(MissingInputs, match="missing or unfinished.*events_long"):
        sequences.enrich_events(spark, settings)
    run_stages(spark, settings, ["events"])
    assert not list_data_files(settings.events_path) & incomplete_files


def test_features_stage_rejects_events_with_mismatched_tick_unit(spark, settings):
    run_stages(spark, replace(settings, decimal_ticks=True), ["events"])
    with pytest.raises(
        MissingInputs,
        match="features has decimal_ticks=False, but events ran with True",
    ):
        run_stages(spark, settings, ["features"])


def test_decimal_ticks_convert_to_minutes(spark, settings):
    checks = run_stages(
        spark, replace(settings, decimal_ticks=True), ["events", "features"]
    )
    assert (
        checks["events"].items()
        >= {"wide_cells": 14, "unreadable_cells": 3, "events": 14}.items()
    )
    first_two_df = (
        spark.read.parquet(settings.enriched_path)
        .filter("id = 2 AND rank <= 2")
        .select("tick", "dt_min")
    )
    assert_same_rows(first_two_df, [(-713, 0.0), (29, 44.52)])


def test_packs_unlabelled_exports_and_warns_on_token_collisions(
    spark, settings, tmp_path, caplog
):
    raw_dir = tmp_path / "uninspected"
    plant.write_csv_files(raw_dir, [2])
    (raw_dir / "train_numeric.csv").write_text("Id,L0_S0_F0\n1,0.5\n")
    (raw_dir / "train_date.csv").write_text("Id,L0_S1002_D1\n1,5\n")
    run_stages(spark, replace(settings, raw_dir=str(raw_dir)))
    assert_same_rows(
        read_sequences(spark, settings), [(1, 1, [1002, 0, 0, 0], [0.0] * 4, None)]
    )
    (warning,) = (
        record.getMessage()
        for record in caplog.records
        if record.levelname == "WARNING"
    )
    assert "colliding_stations=[[0, 1002]]" in warning


@pytest.mark.parametrize(
    "name", ["a-part.parquet", "part-zz.parquet"], ids=["first file", "last file"]
)
def test_corrupt_input_files_are_skipped_only_when_configured(spark, settings, name):
    run_stages(spark, settings, ["events"])
    Path(settings.events_path, name).write_bytes(b"made-up damage")
    with pytest.raises(Py4JJavaError):
        sequences.enrich_events(spark, settings)
    assert (
        sequences.enrich_events(spark, replace(settings, skip_corrupt_files=True))[
            "destination_rows"
        ]
        == 11
    )


def test_all_missing_settings_and_inputs_are_reported_up_front(spark, tmp_path):
    plant.write_csv_files(tmp_path / "few", [3])
    with pytest.raises(
        MissingInputs,
        match="Missing settings: lake_dir; .* train_numeric, train_categorical$",
    ):
        run_stages(spark, Settings(raw_dir=str(tmp_path / "few")))


def test_rejects_date_files_without_date_columns(spark, settings, tmp_path):
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "train_date.csv").write_text("Id,X4_Y41_D3\n1,2\n")
    with pytest.raises(NoDateColumns):
        sequences.build_events(
            spark, replace(settings, raw_dir=str(tmp_path / "other"))
        )
    assert not Path(settings.events_path).exists()


def test_overrides_take_precedence_over_config_file():
    config_path = str(Path(__file__).parents[1] / "conf" / "example.toml")
    overrides = [
        "max_length=64",
        "decimal_ticks=true",
        "run_name=7",
        "spark.sql.ansi.enabled=true",
    ]
    loaded = Settings.load(config_path, overrides)
    assert (loaded.max_length, loaded.decimal_ticks, loaded.run_name) == (64, True, "7")
    assert loaded.spark == {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.ansi.enabled": "true",
    }
    assert loaded.sequences_path == "data/sequences/sequences_T64"


@pytest.mark.parametrize(
    ("overrides", "complaint"),
    [
        (["lenght=3", "colour=red"], "colour, lenght"),
        (["max_length=0", "minutes_per_tick=six"], "int; max_length"),
        (["x"], "name=value"),
    ],
)
def test_invalid_settings_are_reported(overrides, complaint):
    with pytest.raises(BadSettings, match=complaint):
        Settings.load(overrides=overrides)


@pytest.mark.usefixtures("spark")
def test_cli_runs_stages_and_queries(settings, odd_plant, capsys):
    dir_args = [
        "--set",
        f"raw_dir={settings.raw_dir}",
        "--set",
        f"lake_dir={settings.lake_dir}",
    ]
    assert main(["run", "events", *dir_args]) == 0
    assert json.loads(capsys.readouterr().out)["events"]["events"] == 11
    assert main(["query", "column_catalog", odd_plant]) == 0
    assert "Oven.Start" in capsys.readouterr().out
    assert main(["run"]) == 2
    assert "Missing settings: raw_dir, lake_dir" in capsys.readouterr().err


def test_cli_describes_queries_and_passes_parameters(
    spark, odd_plant, tmp_path, capsys
):
    assert main(["describe", "pack_event_log"]) == 0
    assert "max_length=64" in capsys.readouterr().out
    query_args = [
        "query",
        "pack_event_log",
        odd_plant,
        "--save",
        str(tmp_path / "short"),
        "--param",
    ]
    assert main([*query_args, "max_length=3"]) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "short"))
        .selectExpr("size(tokens)")
        .distinct(),
        [(3,)],
    )
    for param, expected_error in [
        ("length=3", "no parameter length"),
        ("max_length=few", "must be of type int"),
    ]:
        assert main([*query_args, param]) == 2
        assert expected_error in capsys.readouterr().err
