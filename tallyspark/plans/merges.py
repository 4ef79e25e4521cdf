"""Batch-by-batch maintenance of the current-ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.merge import LATEST_SCHEMA, merge_latest
from tallyspark.session import output_dir
from tallyspark.sources.ratings import valid_ratings
from tallyspark.streaming.sinks import VersionedTable


def apply_batch(table: VersionedTable, batch: DataFrame) -> None:
    """Merge one batch of rating lines into ``table`` and commit a new
    version recording the highest line applied; a batch whose lines were
    all applied already commits nothing."""
    head = table.latest()
    applied = head[1] if head else None
    fresh = batch if applied is None else batch.filter(F.col("line_no") > applied)
    top = fresh.agg(F.max("line_no")).first()[0]
    if top is None:
        return
    merged = merge_latest(table.read_or_empty(), fresh, applied)
    table.commit(merged, (head[0] + 1) if head else 0, int(top))


def upsert_latest_ratings(spark: SparkSession, data_dir: str, batches: int = 4,
                          out_dir: str | None = None) -> DataFrame:
    """Maintain the current-ratings table by merging the valid lines in
    ``batches`` consecutive ranges of line number; resumes after the last
    applied line when run again, and returns the current table."""
    root = out_dir or output_dir(spark, "latest_ratings", source=data_dir)
    table = VersionedTable(spark, root, LATEST_SCHEMA)
    ratings = valid_ratings(spark, data_dir)
    cuts = ratings.approxQuantile("line_no", [i / batches for i in range(1, batches)], 0.001)
    edges = [None, *sorted(set(cuts)), None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        batch = ratings
        if lo is not None:
            batch = batch.filter(F.col("line_no") > lo)
        if hi is not None:
            batch = batch.filter(F.col("line_no") <= hi)
        apply_batch(table, batch)
    return table.read_or_empty()


UPSERT_LATEST_RATINGS_SQL = """
WITH valid AS (
  SELECT line_no, user_id, movie_id, rating, rated_at FROM movie_ratings
  WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL)
SELECT user_id, movie_id, arg_max(rating, line_no) AS rating,
       arg_max(rated_at, line_no) AS rated_at, max(line_no) AS line_no,
       count(DISTINCT line_no) AS n_lines
FROM valid GROUP BY user_id, movie_id
"""
