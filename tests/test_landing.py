"""Tests that a streaming backlog is processed in tasks of bounded size."""

from tests.support import rows_moved
from tickline import parallel
from tickline.queries import streams


def test_large_batch_of_wide_rows_is_split_across_tasks(
    spark, dense_plant, monkeypatch
):
    monkeypatch.setattr(parallel, "CELLS_PER_TASK", 2000, raising=False)
    with rows_moved(spark) as row_metrics:
        events_df = streams.stream_wide_to_events(spark, dense_plant)
    assert row_metrics.per_task <= 2000
    assert (
        events_df.count()
        == events_df.filter("rank = station + 1 AND tick = id + station")
        .distinct()
        .count()
        == 24_000
    )
