"""Test that control charts shuffle station visits rather than individual readings."""

import numpy as np
import pyarrow as pa

from tests.support import assert_same_rows, rows_moved, rows_of
from tickline.analytics.sensors import control_chart_alarms
from tickline.operators.measurements import Measurements


def test_detects_all_alarms_without_shuffling_every_reading(spark):
    # Synthetic heavy-tailed readings. The last sensor is so sparse that its rolling window spans several blocks.
    rng = np.random.default_rng(3)
    ids = np.arange(4000)
    readings = {f"l0_s1_f{i}": rng.standard_t(2, len(ids)) for i in range(10)}
    readings["l0_s1_f9"][ids % 30 > 0] = np.nan
    readings["l0_s1_f9"][3000] = 1e6
    numeric_df = spark.createDataFrame(pa.table({"id": ids, **readings}))
    date_df = spark.createDataFrame(pa.table({"id": ids, "l0_s1_d1": ids // 7}))
    with rows_moved(spark) as metrics:
        actual = rows_of(
            control_chart_alarms(Measurements.of(numeric_df), date_df, block_rows=800)
        )
    assert metrics.shuffled < 0.6 * sum(
        np.isfinite(values).sum() for values in readings.values()
    )

    expected = []
    for name, values in readings.items():
        valid_ids = np.flatnonzero(np.isfinite(values)).tolist()
        for start, product_id in enumerate(valid_ids[50:]):
            window = values[valid_ids[start : start + 50]]
            reading, mean, std = map(
                float, (values[product_id], window.mean(), window.std(ddof=1))
            )
            if abs(reading - mean) > 3 * std:
                expected.append((name, product_id, product_id // 7, reading, mean, std))
    assert_same_rows(actual, expected)
