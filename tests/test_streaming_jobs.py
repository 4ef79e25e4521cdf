"""Streaming jobs: final sink tables equal batch results, also when the
query is stopped part way and restarted from its checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyspark.streaming import purchases as sp
from tallyspark.streaming import ratings as sr
from tallyspark.streaming.sinks import VersionedTable
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (sr.stream_daily_rating_counts, sr.STREAM_DAILY_RATING_COUNTS_SQL),
    (sr.stream_movie_counts, sr.STREAM_MOVIE_COUNTS_SQL),
    (sr.stream_dedupe_ratings, sr.STREAM_DEDUPE_RATINGS_SQL),
    (sp.stream_purchase_totals, sp.STREAM_PURCHASE_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_whole_stream_equals_batch(spark, data_root, job, sql):
    data_dir = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, data_dir), duck_rows(sql, data_dir))
    # Running again resumes from the checkpoint and changes nothing.
    assert_same_rows(job(spark, data_dir), duck_rows(sql, data_dir))


def _split_into_files(spark, data_dir, table, folder, pieces, order):
    """Write a table as ``pieces`` files in order, one write per file."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    if order:
        bounds = df.approxQuantile(order, [i / pieces for i in range(1, pieces)], 0.0)
        edges = [None, *bounds, None]
    paths = []
    for i in range(pieces):
        part = df
        if order:
            if edges[i] is not None:
                part = part.filter(F.col(order) > edges[i])
            if edges[i + 1] is not None:
                part = part.filter(F.col(order) <= edges[i + 1])
        else:
            part = df.filter(F.pmod(F.xxhash64("value"), F.lit(pieces)) == i)
        path = os.path.join(folder, f"piece-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _run(query):
    query.awaitTermination()


@pytest.mark.parametrize("name", ["daily", "movies", "dedupe", "purchases"])
def test_restart_part_way(spark, data_root, tmp_path, name):
    data_dir = os.path.join(data_root, "odd")
    table = "purchase_lines" if name == "purchases" else "movie_ratings"
    staged = tmp_path / "staged"
    live = tmp_path / "live"
    live.mkdir()
    pieces = _split_into_files(spark, data_dir, table, str(staged), 3,
                               None if name == "purchases" else "line_no")
    sink, chk = str(tmp_path / "sink"), str(tmp_path / "chk")
    start = {"daily": sr.start_daily_rating_counts, "movies": sr.start_movie_counts,
             "dedupe": sr.start_dedupe_ratings, "purchases": sp.start_purchase_totals}[name]
    for i, piece in enumerate(pieces):
        for f in sorted(os.listdir(piece)):
            if f.endswith(".parquet"):
                os.link(os.path.join(piece, f), live / f"{i:03d}-{f}")
        _run(start(spark, (str(live), "*.parquet"), sink, chk))
    if name == "daily":
        got = VersionedTable(spark, sink, sr.DAILY_COUNTS_SCHEMA).read()
        sql = sr.STREAM_DAILY_RATING_COUNTS_SQL
    elif name == "movies":
        got = VersionedTable(spark, sink, sr.MOVIE_COUNTS_SCHEMA).read()
        sql = sr.STREAM_MOVIE_COUNTS_SQL
    elif name == "dedupe":
        got = spark.read.parquet(sink).select("line_no", "user_id", "movie_id", "rating",
                                              "rated_at")
        sql = sr.STREAM_DEDUPE_RATINGS_SQL
    else:
        got = VersionedTable(spark, f"{sink}/totals", sp.TOTALS_SCHEMA).read()
        sql = sp.STREAM_PURCHASE_TOTALS_SQL
    assert_same_rows(got, duck_rows(sql, data_dir))


def test_watermark_drops_only_late_lines(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r.hour_start: r.n for r in sr.stream_hourly_counts_watermarked(spark, data_dir).collect()}
    full = {r[0].replace(tzinfo=None): r[1] for r in duck_rows(
        "SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', rated_at)) AS h, count(*) "
        "FROM movie_ratings WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL GROUP BY 1",
        data_dir)}
    assert got
    assert all(got[h] <= full[h] for h in got)
    assert sum(got.values()) >= 0.9 * sum(full.values())


def test_streams_read_a_table_of_several_part_files(spark, sf_small, tmp_path):
    from tallyspark.plans.ratings import movie_popularity
    from tallyspark.streaming.ratings import stream_movie_counts
    table = spark.read.parquet(os.path.join(sf_small, "movie_ratings.parquet"))
    table.repartition(4).write.parquet(str(tmp_path / "movie_ratings.parquet"))
    streamed = sorted(tuple(r)[:2] for r in stream_movie_counts(spark, str(tmp_path)).collect())
    assert streamed and streamed == sorted(tuple(r)[:2] for r in movie_popularity(spark, sf_small).collect())


@pytest.mark.parametrize("start,table", [
    (sr.start_daily_rating_counts, "movie_ratings"),
    (sr.start_dedupe_ratings, "movie_ratings"),
    (sr.start_movie_counts, "movie_ratings"),
    (sr.start_hourly_counts, "movie_ratings"),
    (sp.start_purchase_totals, "purchase_lines")])
def test_small_files_share_a_batch(spark, sf_small, tmp_path, start, table):
    rows = spark.read.parquet(os.path.join(sf_small, f"{table}.parquet"))
    rows.repartition(4).write.parquet(str(tmp_path / f"{table}.parquet"))
    query = start(spark, sr.table_source(str(tmp_path), table), str(tmp_path / "sink"), str(tmp_path / "chk"))
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [rows.count()]
