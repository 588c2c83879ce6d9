"""Tests for reading CSV exports from a directory, using malformed files from the synthetic plant dataset."""

import gzip
import math
from pathlib import Path

import pytest

from tests import plant
from tickline.analytics.export_audit import (
    check_delivery_status,
    format_missing_files_message,
    count_cast_failures,
)
from tickline.sources.tables import EXPORT_FILES, EXPORT_LINES, load


def test_missing_delivery_files_are_reported_in_one_message(spark, odd_plant):
    status_df = check_delivery_status(
        load(spark, odd_plant, EXPORT_FILES), load(spark, odd_plant, EXPORT_LINES)
    )
    assert format_missing_files_message(status_df).endswith(
        "train_categorical of delivery 2, train_numeric of delivery 3"
    )
    assert format_missing_files_message(status_df.filter("delivery = 1")) is None
