"""Jobs added beyond the original set, against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from tallyspark.plans import heroes, purchases, ratings, weather, words
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (heroes.hero_name_conflicts, heroes.HERO_NAME_CONFLICTS_SQL),
    (weather.station_data_quality, weather.STATION_DATA_QUALITY_SQL),
    (ratings.movie_genre_pairs, ratings.MOVIE_GENRE_PAIRS_SQL),
    (ratings.rating_drift_by_movie, ratings.RATING_DRIFT_BY_MOVIE_SQL),
    (ratings.rater_retention, ratings.RATER_RETENTION_SQL),
    (weather.temperature_anomalies, weather.TEMPERATURE_ANOMALIES_SQL),
    (words.section_keywords, words.SECTION_KEYWORDS_SQL),
    (purchases.also_bought_items, purchases.ALSO_BOUGHT_ITEMS_SQL),
    (purchases.purchase_repeat_lines, purchases.PURCHASE_REPEAT_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duck_rows(sql, data_dir))


def test_line_before_crosses_spans_and_gaps(spark):
    rows = [(1, "a"), (2, "a"), (9, "a"), (10, None), (11, "a"), (57, "b"), (58, "b")]
    got = purchases.with_line_before(spark.createDataFrame(rows, "line_no bigint, value string"), span=5)
    assert [r["before"] for r in got.orderBy("line_no").collect()] == [None, "a", "a", "a", None, "a", "b"]
