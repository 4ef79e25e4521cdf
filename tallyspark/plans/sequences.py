"""Jobs over the ratings log in order: late arrivals, per-user gaps and
sessions.

Each runs on :func:`tallyspark.operators.scan.ordered_scan`, which range
partitions the rows on the order key, so the global arrival order and the
time order of a very active user are spread over many tasks instead of one
window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.scan import Scan, ordered_scan
from tallyspark.sources.ratings import valid_ratings

MICROS = 1_000_000
DAY_MICROS = 86_400 * MICROS


def _with_micros(df: DataFrame) -> DataFrame:
    return df.withColumn("ts_us", F.unix_micros("rated_at"))


def late_ratings_report(spark: SparkSession, data_dir: str,
                        tolerance_s: int = 86_400) -> DataFrame:
    """Lines whose time is more than ``tolerance_s`` before the latest time
    among all earlier lines (the high-water mark), with their lateness."""
    rows = _with_micros(valid_ratings(spark, data_dir))
    scanned = ordered_scan(rows, ["line_no"], [Scan("high_us", "ts_us", "max", inclusive=False)])
    late = scanned.filter(F.col("ts_us") < F.col("high_us") - tolerance_s * MICROS)
    return late.select("line_no", "user_id", "movie_id", "rated_at",
                       F.floor((F.col("high_us") - F.col("ts_us")) / MICROS)
                       .cast("bigint").alias("lateness_s"))


def _with_previous(rows: DataFrame) -> DataFrame:
    """Add the previous line's user and time in (user, time, line) order."""
    return ordered_scan(_with_micros(rows), ["user_id", "ts_us", "line_no"],
                        [Scan("prev_user", "user_id", "last", inclusive=False),
                         Scan("prev_us", "ts_us", "last", inclusive=False)])


def rating_gaps_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with two or more lines: number of gaps between consecutive
    lines in time order, their mean, lower median and maximum in seconds.

    The lower median is exact: gaps are counted per (user, gap value), a
    running count over those values (another ordered scan) locates the
    ``floor((gaps + 1) / 2)``-th smallest.
    """
    prev = _with_previous(valid_ratings(spark, data_dir))
    gaps = (prev.filter(F.col("prev_user") == F.col("user_id"))
            .select("user_id", F.floor((F.col("ts_us") - F.col("prev_us")) / MICROS)
                    .cast("bigint").alias("gap")))
    per_value = gaps.groupBy("user_id", "gap").agg(F.count(F.lit(1)).alias("c"))
    stats = per_value.groupBy("user_id").agg(
        F.sum("c").alias("gaps"),
        (F.sum(F.col("gap") * F.col("c")) / F.sum("c")).alias("mean_gap_s"),
        F.max("gap").alias("max_gap_s"))
    running = ordered_scan(per_value, ["user_id", "gap"], [Scan("upto", "c", "sum")])
    base = running.groupBy("user_id").agg(F.min(F.col("upto") - F.col("c")).alias("base"))
    median = (running.join(base, "user_id").join(stats.select("user_id", "gaps"), "user_id")
              .filter(F.col("upto") - F.col("base") >= F.floor((F.col("gaps") + 1) / 2))
              .groupBy("user_id").agg(F.min("gap").alias("median_gap_s")))
    return (stats.join(median, "user_id")
            .select("user_id", F.col("gaps").cast("bigint"), "mean_gap_s",
                    "median_gap_s", "max_gap_s"))


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user: a new session starts at the user's first line and
    at every line at least ``gap_minutes`` after the previous one."""
    gap_us = gap_minutes * 60 * MICROS
    prev = _with_previous(valid_ratings(spark, data_dir))
    starts = prev.withColumn(
        "start_us", F.when(F.col("prev_user").isNull()
                           | (F.col("prev_user") != F.col("user_id"))
                           | (F.col("ts_us") - F.col("prev_us") >= gap_us), F.col("ts_us")))
    tagged = ordered_scan(starts, ["user_id", "ts_us", "line_no"],
                          [Scan("session_us", "start_us", "last")])
    return (tagged.groupBy("user_id", "session_us").agg(
        F.min("rated_at").alias("session_start"), F.max("rated_at").alias("session_end"),
        F.count(F.lit(1)).alias("n"), F.countDistinct("movie_id").alias("movies"))
        .select("user_id", "session_start", "session_end", "n", "movies"))


# DuckDB statements of the jobs above, used by tests as independent checks.
_VALID = """valid AS (
  SELECT line_no, user_id, movie_id, rating, rated_at FROM movie_ratings
  WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL)"""
LATE_RATINGS_REPORT_SQL = f"""WITH {_VALID},
h AS (SELECT *, max(rated_at) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING
                                     AND 1 PRECEDING) AS hw FROM valid)
SELECT line_no, user_id, movie_id, rated_at,
       CAST(floor(epoch(hw) - epoch(rated_at)) AS BIGINT) AS lateness_s
FROM h WHERE rated_at < hw - INTERVAL 1 DAY"""
RATING_GAPS_PER_USER_SQL = f"""WITH {_VALID},
o AS (SELECT user_id, epoch(rated_at) - epoch(lag(rated_at) OVER (PARTITION BY user_id
        ORDER BY rated_at, line_no)) AS gap FROM valid),
g AS (SELECT user_id, CAST(gap AS BIGINT) AS gap FROM o WHERE gap IS NOT NULL),
r AS (SELECT user_id, gap, row_number() OVER (PARTITION BY user_id ORDER BY gap) AS rn,
             count(*) OVER (PARTITION BY user_id) AS gaps FROM g)
SELECT user_id, max(gaps) AS gaps, avg(gap) AS mean_gap_s,
       min(gap) FILTER (WHERE rn = (gaps + 1) // 2) AS median_gap_s, max(gap) AS max_gap_s
FROM r GROUP BY user_id"""
USER_SESSIONS_SQL = f"""WITH {_VALID},
o AS (SELECT *, lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at, line_no) AS prev
      FROM valid),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR rated_at >= prev + INTERVAL 30 MINUTE THEN 1
                         ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY rated_at, line_no) AS sid FROM o)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       count(*) AS n, count(DISTINCT movie_id) AS movies
FROM s GROUP BY user_id, sid"""
