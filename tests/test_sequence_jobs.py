"""Ordered-scan jobs against DuckDB window statements."""

from __future__ import annotations

import os

import pytest

from tallyspark.plans import sequences as q
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (q.late_ratings_report, q.LATE_RATINGS_REPORT_SQL),
    (q.rating_gaps_per_user, q.RATING_GAPS_PER_USER_SQL),
    (q.user_sessions, q.USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duck_rows(sql, data_dir))
