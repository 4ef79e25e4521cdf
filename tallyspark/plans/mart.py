"""The ratings mart: rating events with all that is known about their movie
and viewer, ready for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.catalogue import GENRE_LIST_SQL
from tallyspark.plans.ratings import PROFILES_CTE, VALID_RATINGS_CTE, dedupe_ratings
from tallyspark.runs import add_run, newest_rows
from tallyspark.session import output_dir, shuffle_partitions
from tallyspark.sources import catalogue
from tallyspark.sources.profiles import normalised_profiles
from tallyspark.sources.ratings import with_year_month
from tallyspark.sources.tables import read_table

MART_SCHEMA = ("line_no bigint, user_id bigint, movie_id bigint, rating int, rated_at timestamp, year_month string, "
               "title string, genres array<string>, release_year int, gender string, occupation string, age_band string")


def described_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct rating event with what is known about its viewer and
    movie, spread by month and line.

    Titles are joined last and genres travel as one text, so that the events
    are still short whenever they are shuffled.
    """
    movies = catalogue.movie_details(read_table(spark, data_dir, "movie_lines")).withColumn(
        "genres", F.nullif(F.array_join("genres", "|"), F.lit("")))
    viewers = normalised_profiles(read_table(spark, data_dir, "viewer_profiles")).select(
        "user_id", "gender", "occupation", "age_band")
    events = with_year_month(dedupe_ratings(spark, data_dir).drop("copies"))
    rows = events.join(viewers, "user_id", "left").join(movies, "movie_id", "left").repartitionByRange(
        shuffle_partitions(spark), "year_month", "line_no")
    return rows.withColumn("genres", F.coalesce(F.split("genres", r"\|"), F.array().cast("array<string>")))


def ratings_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row for each distinct rating event with its movie's title, genres
    and release year and its viewer's gender, occupation and age band,
    written partitioned by ``year_month``.

    Movies and viewers have one row each before they meet the events, so an
    event is never multiplied; unknown ones leave their columns null, and
    ``genres`` empty.  Adaptive execution splits the events of a hot movie.
    A rerun replaces the months it writes.
    """
    folder = out_dir or output_dir(spark, "ratings_mart", source=data_dir)
    columns = [field.split()[0] for field in MART_SCHEMA.split(", ")]
    add_run(described_events(spark, data_dir).select(columns), folder, ("year_month",))
    return newest_rows(spark, folder, MART_SCHEMA, "year_month").select(columns)


RATINGS_MART_SQL = rf"""
WITH {VALID_RATINGS_CTE}, {PROFILES_CTE},
lines AS (
  SELECT line_no, string_split(regexp_replace(coalesce(try(decode(raw)), regexp_replace(
           CAST(raw AS VARCHAR), '\\x[89A-Fa-f][0-9A-Fa-f]', '�', 'g')), '\|+$', ''), '|') AS fields
  FROM movie_lines),
movies AS (
  SELECT CAST(fields[1] AS BIGINT) AS movie_id, arg_max(fields, line_no) AS fields
  FROM lines WHERE len(fields) >= 2 AND regexp_matches(fields[1], '^-?[0-9]+$') GROUP BY 1),
events AS (
  SELECT min(line_no) AS line_no, user_id, movie_id, rating, rated_at FROM valid
  GROUP BY user_id, movie_id, rating, rated_at)
SELECT e.*, strftime(timezone('UTC', rated_at), '%Y-%m') AS year_month, fields[2] AS title,
       CASE WHEN len(fields) = 24 THEN list_transform(
         list_filter(range(1, 20), lambda i: fields[5 + i] = '1'), lambda i: GENRES[i]) ELSE [] END AS genres,
       CAST(year(try_strptime(fields[3], '%d-%b-%Y')) AS INTEGER) AS release_year,
       gender, occupation, age_band
FROM events e LEFT JOIN movies USING (movie_id) LEFT JOIN profiles USING (user_id)
""".replace("GENRES", GENRE_LIST_SQL)
