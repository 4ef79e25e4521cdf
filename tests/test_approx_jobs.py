"""Approximate jobs held to their stated error bounds against exact
answers computed by DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from tallyspark.plans import purchases, ratings, words
from tests.helpers import duck_rows

VALID = ("WITH valid AS (SELECT * FROM movie_ratings "
         "WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL) ")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_raters(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = dict(duck_rows(VALID + "SELECT movie_id, count(DISTINCT user_id) FROM valid "
                                   "GROUP BY 1", data_dir))
    got = {r.movie_id: r.raters_est for r in ratings.distinct_raters_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for movie, true in exact.items():
        bound = 0.05 * true if true >= 1000 else max(0.10 * true, 3)
        assert abs(got[movie] - true) <= bound, (movie, got[movie], true)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_heavy_hitters(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = dict(duck_rows(VALID + "SELECT movie_id, count(*) FROM valid GROUP BY 1", data_dir))
    n = sum(exact.values())
    got = {r.movie_id: r.n_est for r in ratings.heavy_hitter_movies_approx(spark, data_dir).collect()}
    assert len(got) <= 20 and 17 in got
    assert {m for m, c in exact.items() if c > n / 50} <= set(got)
    for movie, est in got.items():
        assert exact[movie] <= est <= exact[movie] + n / 1000
        assert exact[movie] >= n / 1000


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_user_activity_quantiles(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    counts = sorted(c for (c,) in duck_rows(VALID + "SELECT count(*) FROM valid GROUP BY user_id",
                                            data_dir))
    users = len(counts)
    for row in ratings.user_activity_quantiles_approx(spark, data_dir).collect():
        target = math.ceil(row.q * users)
        ranks = [i + 1 for i, c in enumerate(counts) if c == row.n_est]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * users


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_spend_quantiles(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    totals = sorted(r.total for r in purchases.total_by_customer(spark, data_dir).collect())
    m = len(totals)
    for row in purchases.spend_quantiles_approx(spark, data_dir).collect():
        target = math.ceil(row.q * m)
        ranks = [i + 1 for i, t in enumerate(totals) if t == row.value_est]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * m


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_words(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = dict(duck_rows(
        "WITH w AS (SELECT line_no, lower(unnest(regexp_extract_all(value, '[A-Za-z0-9_]+'))) "
        "AS word FROM book_lines) SELECT CAST(floor(line_no / 1000) AS BIGINT), "
        "count(DISTINCT word) FROM w GROUP BY ROLLUP (1)", data_dir))
    got = {r.section: r.distinct_est for r in words.distinct_words_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for section, true in exact.items():
        if true < 50:
            assert got[section] == true
        else:
            assert abs(got[section] - true) <= 0.05 * true


def test_stratified_sample(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    per_star = dict(duck_rows(VALID + "SELECT rating, count(*) FROM valid GROUP BY 1", data_dir))
    sample = ratings.stratified_rating_sample(spark, data_dir)
    kept = {r.rating: r.n for r in sample.groupBy("rating").count().withColumnRenamed(
        "count", "n").collect()}
    for star, m in per_star.items():
        expected = 0.01 * m
        assert abs(kept.get(star, 0) - expected) <= 4 * math.sqrt(expected) + 2
    again = ratings.stratified_rating_sample(spark, data_dir).repartition(13)
    assert sorted(r.line_no for r in again.collect()) == sorted(r.line_no for r in sample.collect())
