"""Streaming jobs over the ratings log.

The log is read with ``readStream`` from a folder (or file) of Parquet
files in arrival order.  A batch takes up to BATCH_BYTES of them, so a table
of many small files is not paid for file by file; ``max_files_per_trigger``
sets a number of files instead.
Every query keeps its progress and state in a checkpoint folder, so a
stopped query restarts where it left off without losing or repeating
lines.  Each ``run_*`` function runs a query until the input available at
start is consumed and returns the sink table.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyspark.functions.time import utc_date
from tallyspark.session import checkpoint_dir, output_dir
from tallyspark.sources.ratings import is_valid_rating
from tallyspark.sources.tables import SCHEMAS
from tallyspark.streaming.sinks import VersionedTable

RATINGS_SCHEMA = SCHEMAS["movie_ratings"]
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, source: tuple[str, str], schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files, or folders of files, in folder ``source[0]``
    whose names match the glob ``source[1]``, oldest first."""
    size = (("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None
            else ("maxFilesPerTrigger", max_files_per_trigger))
    return spark.readStream.schema(schema).option(*size).parquet(posixpath.join(*source))


def ratings_stream(spark: SparkSession, source: tuple[str, str],
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The ratings log files of ``source`` as a stream of valid lines."""
    return file_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger).filter(
        is_valid_rating())


def table_source(data_dir: str, name: str) -> tuple[str, str]:
    """Stream source of one table, a file or a folder of part files.

    A glob that only the table's own name matches: file streams take a plain
    path for the folder to watch."""
    return (data_dir, f"{name}.parque[t]")


def _locations(spark: SparkSession, name: str, source: tuple[str, str]) -> tuple[str, str]:
    """Sink and checkpoint folders of a query, keyed by its input so two
    inputs never share progress."""
    tag = hashlib.sha1("/".join(source).encode()).hexdigest()[:12]
    return (output_dir(spark, "streams", f"{name}-{tag}"),
            posixpath.join(checkpoint_dir(spark), "streams", f"{name}-{tag}"))


# ---- daily counts -----------------------------------------------------------

DAILY_COUNTS_SCHEMA = "day date, rating int, n bigint"


def start_daily_rating_counts(spark: SparkSession, source: tuple[str, str], sink: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """Count valid lines per (UTC day, star).  No watermark: late lines are
    never dropped.  The complete result (days x stars rows) replaces the
    sink table after each batch."""
    counts = (ratings_stream(spark, source, max_files_per_trigger)
              .groupBy(utc_date(F.col("rated_at")).alias("day"), "rating")
              .agg(F.count(F.lit(1)).alias("n")))
    table = VersionedTable(spark, sink, DAILY_COUNTS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        head = table.latest()
        if head is None or head[0] < batch_id:
            table.commit(batch.select("day", "rating", "n"), batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed count of valid ratings per UTC day and star."""
    source = table_source(data_dir, "movie_ratings")
    sink, chk = _locations(spark, "daily_rating_counts", source)
    start_daily_rating_counts(spark, source, sink, chk).awaitTermination()
    return VersionedTable(spark, sink, DAILY_COUNTS_SCHEMA).read_or_empty()


# ---- per-movie counts upserted into a serving table --------------------------

MOVIE_COUNTS_SCHEMA = "movie_id bigint, n bigint, sum_rating bigint, mean_rating double, " \
                      "last_line_no bigint"


def start_movie_counts(spark: SparkSession, source: tuple[str, str], sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Running count, rating sum and last line per movie.  After each batch
    the movies it changed are upserted into the serving table."""
    totals = (ratings_stream(spark, source, max_files_per_trigger)
              .groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum_rating"),
                   F.max("line_no").alias("last_line_no")))
    table = VersionedTable(spark, sink, MOVIE_COUNTS_SCHEMA)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        head = table.latest()
        if head is not None and head[0] >= batch_id:
            return
        fresh = changed.select("movie_id", "n", F.col("sum_rating").cast("bigint"),
                               (F.col("sum_rating") / F.col("n")).alias("mean_rating"),
                               "last_line_no")
        kept = table.read_or_empty().join(fresh.select("movie_id"), "movie_id", "left_anti")
        table.commit(kept.unionByName(fresh), batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving table of per-movie counts and means, maintained by a stream."""
    source = table_source(data_dir, "movie_ratings")
    sink, chk = _locations(spark, "movie_counts", source)
    start_movie_counts(spark, source, sink, chk).awaitTermination()
    return VersionedTable(spark, sink, MOVIE_COUNTS_SCHEMA).read_or_empty()


# ---- exactly-once removal of repeated rating events --------------------------

EVENT_SCHEMA = "line_no bigint, user_id bigint, movie_id bigint, rating int, " \
               "rated_at timestamp, year_month string"
EVENT_KEY = ["user_id", "movie_id", "rating", "rated_at"]


def start_dedupe_ratings(spark: SparkSession, source: tuple[str, str], sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append each distinct rating event once, with its first line number.

    Each batch keeps the first line of every event it holds and drops the
    events the sink already has.  The sink is partitioned by month of the
    event, and only the months present in the batch are read, so the
    check touches a bounded slice of the sink.  A replayed batch finds its
    own events already written and appends nothing.
    """
    def append_new(batch: DataFrame, batch_id: int) -> None:
        firsts = (batch.groupBy(*EVENT_KEY).agg(F.min("line_no").alias("line_no"))
                  .withColumn("year_month", F.date_format(utc_date(F.col("rated_at")), "yyyy-MM"))
                  .persist())
        try:
            months = [r[0] for r in firsts.select("year_month").distinct().collect()]
            if not months:
                return
            try:
                seen = (spark.read.schema(EVENT_SCHEMA).parquet(sink)
                        .filter(F.col("year_month").isin(months)).select(*EVENT_KEY))
                new = firsts.join(seen, EVENT_KEY, "left_anti")
            except AnalysisException:  # no sink folder before the first batch
                new = firsts
            (new.select("line_no", *EVENT_KEY, "year_month")
             .write.mode("append").partitionBy("year_month").parquet(sink))
        finally:
            firsts.unpersist()

    writer = (ratings_stream(spark, source, max_files_per_trigger)
              .writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct rating event once, with the line of its first copy."""
    source = table_source(data_dir, "movie_ratings")
    sink, chk = _locations(spark, "dedupe_ratings", source)
    start_dedupe_ratings(spark, source, sink, chk).awaitTermination()
    return (spark.read.schema(EVENT_SCHEMA).parquet(sink)
            .select("line_no", "user_id", "movie_id", "rating", "rated_at"))


# ---- hourly event-time counts with a watermark -------------------------------

def start_hourly_counts(spark: SparkSession, source: tuple[str, str], sink: str, checkpoint: str,
                        delay: str = "6 hours", max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Valid lines per event-time hour.  Lines older than the watermark
    (the latest event time seen minus ``delay``) are dropped; an hour is
    appended to the sink once the watermark passes its end."""
    counts = (ratings_stream(spark, source, max_files_per_trigger)
              .withWatermark("rated_at", delay)
              .groupBy(F.window("rated_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("hour_start"), "n"))
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_hourly_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time counts; data later than the watermark is dropped."""
    source = table_source(data_dir, "movie_ratings")
    sink, chk = _locations(spark, "hourly_counts", source)
    start_hourly_counts(spark, source, sink, chk).awaitTermination()
    return spark.read.schema("hour_start timestamp, n bigint").parquet(sink)


# DuckDB statements of the final sink tables, used by tests as independent
# checks (a batch computation over the whole log).
_VALID = """valid AS (
  SELECT line_no, user_id, movie_id, rating, rated_at FROM movie_ratings
  WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL)"""
STREAM_DAILY_RATING_COUNTS_SQL = f"""WITH {_VALID}
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, rating, count(*) AS n
FROM valid GROUP BY 1, 2"""
STREAM_MOVIE_COUNTS_SQL = f"""WITH {_VALID}
SELECT movie_id, count(*) AS n, CAST(sum(rating) AS BIGINT) AS sum_rating,
       sum(rating) / count(*) AS mean_rating, max(line_no) AS last_line_no
FROM valid GROUP BY movie_id"""
STREAM_DEDUPE_RATINGS_SQL = f"""WITH {_VALID}
SELECT min(line_no) AS line_no, user_id, movie_id, rating, rated_at
FROM valid GROUP BY user_id, movie_id, rating, rated_at"""
