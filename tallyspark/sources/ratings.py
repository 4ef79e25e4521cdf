"""Ratings log: validation, quarantine and the month-partitioned landing.

A rating line is valid when ``rating`` is an integer from 1 to 5 and
``rated_at`` is set.  Valid lines are kept unchanged, repeats and re-rates
included, because the downstream jobs count every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.time import utc_month
from tallyspark.runs import add_run, newest_rows
from tallyspark.sources.tables import read_table

RATING_COLUMNS = ["line_no", "user_id", "movie_id", "rating", "rated_at"]


def rejection_reason():
    """Why a rating line is bad, or null when it is valid."""
    return (F.when(F.col("rating").isNull(), F.lit("null_rating"))
            .when(~F.col("rating").between(1, 5), F.lit("rating_out_of_range"))
            .when(F.col("rated_at").isNull(), F.lit("null_rated_at")))


def is_valid_rating():
    """Predicate of a valid rating line (pushed down to the scan)."""
    return F.col("rating").between(1, 5) & F.col("rated_at").isNotNull()


def valid_ratings_of(raw: DataFrame) -> DataFrame:
    """The valid lines of a ratings DataFrame, unchanged."""
    return raw.select(*RATING_COLUMNS).filter(is_valid_rating())


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines of the ``movie_ratings`` table."""
    return valid_ratings_of(read_table(spark, data_dir, "movie_ratings"))


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Bad rating lines with the reason they were rejected."""
    return (raw.select(*RATING_COLUMNS, rejection_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def with_year_month(ratings: DataFrame) -> DataFrame:
    """Add the UTC calendar month of ``rated_at`` as ``yyyy-MM``."""
    return ratings.withColumn("year_month", utc_month(F.col("rated_at")))


def land_ratings(raw: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Land valid lines partitioned by ``year_month`` and bad lines with
    their reason.

    A month written by this run replaces that month of earlier runs, and
    other months stay, so rerunning over the same input leaves the table
    unchanged and never duplicates a month.  Rows are range partitioned on (month, line)
    before the write: a busy month spreads over many tasks, and each task
    writes files for only one or two months.
    """
    spark = raw.sparkSession
    valid = with_year_month(valid_ratings_of(raw))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    add_run(valid.repartitionByRange(parts, "year_month", "line_no"), table_dir, ("year_month",))
    add_run(quarantined_ratings(raw), quarantine_dir)


LANDED_SCHEMA = ("line_no bigint, user_id bigint, movie_id bigint, rating int, "
                 "rated_at timestamp, year_month string")


def read_landed_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed ratings table: each month from the newest run that wrote it."""
    return newest_rows(spark, table_dir, LANDED_SCHEMA, "year_month")


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``movie_ratings`` table with its declared schema."""
    return read_table(spark, data_dir, "movie_ratings")
