"""Current-ratings merges: any batching, re-applied batches and a single
pass all give the same table."""

from __future__ import annotations

import os
from tallyspark.plans import merges as m
from tests.helpers import assert_same_rows, duck_rows


def test_matches_duckdb(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    assert_same_rows(m.upsert_latest_ratings(spark, data_dir), duck_rows(
        m.UPSERT_LATEST_RATINGS_SQL, data_dir))
