"""Reruns replace what readers see: months come from the newest run that
wrote them, whole tables from the newest complete run."""

from __future__ import annotations

import os

from tallyspark.plans import ratings
from tests.helpers import assert_same_rows, duck_rows


def test_rerunning_ingest_leaves_the_table_unchanged(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    out = str(tmp_path / "ratings")
    expected = duck_rows(ratings.INGEST_RATINGS_SQL, data_dir)
    for _ in range(2):
        assert_same_rows(ratings.ingest_ratings(spark, data_dir, out_dir=out), expected)
