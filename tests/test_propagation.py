"""Test that corrections propagate to a large event table without a full-table shuffle."""

from functools import partial

from tests.support import rows_moved
from tickline.queries import streams
from tickline.sources.keyed_table import KeyedTable
from tickline.sources.tables import CORRECTIONS
from tickline.streaming import corrections


def test_events_of_uncorrected_products_are_never_shuffled(
    spark, table, dense_plant, tmp_path, monkeypatch, spark_conf
):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(
        corrections, "KeyedTable", partial(KeyedTable, rows_per_file=2500)
    )
    schema = "correction_id bigint, id bigint, column_name string, tick bigint, issued_tick bigint"
    corrections_df = table(
        schema,
        *((product, product, "l0_s39_d39", None, 1) for product in range(0, 600, 30)),
    )
    corrections_df.write.parquet(f"{dense_plant}/{CORRECTIONS}.parquet")
    with rows_moved(spark) as metrics:
        changes_df = streams.propagate_date_corrections(
            spark, dense_plant, str(tmp_path)
        )
    assert metrics.shuffled < 24_000 / 2
    assert dict(changes_df.groupBy("outcome").count().collect()) == {
        "changed": 20,
        "same": 580,
    }

    events_df = spark.read.parquet(str(tmp_path / "events_long_enriched")).select(
        "id", "rank", "tick"
    )
    lengths = {product: 40 if product % 30 else 39 for product in range(600)}
    expected = [
        (product, step + 1, product + step)
        for product, length in lengths.items()
        for step in range(length)
    ]
    assert sorted(events_df.collect()) == expected
