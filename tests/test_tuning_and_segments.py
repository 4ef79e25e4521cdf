"""Cross-validated settings and audience segments, held to their quality."""

from __future__ import annotations

import math
import os

import numpy as np
from tallyspark.plans.segments import segment, viewer_taste_segments
from tests.helpers import duck_rows


def test_few_different_points(spark):
    points = spark.createDataFrame([(i, [float(i % 3), 1.0]) for i in range(30)], "id int, at array<double>")
    placed, _ = segment(points, "at", 8)
    groups = {(r["at"][0], r["segment"], r["distance"]) for r in placed.collect()}
    assert len(groups) == 3 and len({s for _, s, _ in groups}) == 3
    assert segment(points.limit(0), "at", 8)[0].count() == 0
    assert segment(points.filter("id = 1"), "at", 8)[0].first()["distance"] == 0
