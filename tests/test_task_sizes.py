"""Test that tasks are sized by event count rather than compressed input size."""

import pytest

from tests.support import Stop, rows_moved
from tickline import parallel
from tickline.queries import sequences


def test_export_parallelism_scales_with_event_count(
    spark, dense_plant, monkeypatch, spark_conf
):
    spark_conf({"spark.sql.files.openCostInBytes": "1k"})
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 2000, raising=False)
    monkeypatch.setattr(parallel, "CELLS_PER_TASK", 2000, raising=False)
    with rows_moved(spark) as metrics:
        products_df = sequences.export_sequence_shards(spark, dense_plant, shards=12)
    assert metrics.per_task <= 4000
    assert products_df.groupBy(
        "n_files", "long_events", "enriched_events"
    ).count().collect() == [(3, 40, 40, 600)]


def test_in_tasks_restores_session_config_on_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(Stop), parallel.in_tasks(spark, 9):
        assert spark.range(10).repartition("id").rdd.getNumPartitions() == 9
        raise Stop
    assert spark.conf.getAll == original_conf
