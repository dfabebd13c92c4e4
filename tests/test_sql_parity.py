"""Library queries against their SQL statements on the stored tables (smallest scale and the copy with odd rows)."""

import pytest

from table_checks import data_dir
from meterline.plans import  trips


def test_feature_table_layout(spark):
    from meterline import schemas

    assert trips.trip_features(spark, data_dir("sf0.001")).columns == schemas.FEATURE_COLUMNS
