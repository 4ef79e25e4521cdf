"""Friends-list jobs: landing, per-age and per-name means, table queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.stats import count_by, truncated_mean
from tallyspark.plans.landing import land
from tallyspark.session import output_dir
from tallyspark.sources import people as src
from tallyspark.sources.tables import read_table


def people_of(spark: SparkSession, data_dir: str, on_error: str = "quarantine") -> DataFrame:
    """Good people rows parsed from the friends list."""
    return src.people(read_table(spark, data_dir, "friend_lines"), on_error)


def ingest_people(spark: SparkSession, data_dir: str, on_error: str = "quarantine",
                  out_dir: str | None = None) -> DataFrame:
    """Parse the friends list into typed people rows and land them, with
    malformed lines quarantined with their raw text.  ``on_error='fail'``
    stops at the first malformed line instead."""
    lines = read_table(spark, data_dir, "friend_lines")
    return land(spark, src.people(lines, on_error), src.bad_people_lines(lines),
                out_dir or output_dir(spark, "people", source=data_dir),
                "id bigint, name string, age int, num_friends int")


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean friend count per age, ascending by that mean."""
    return (people_of(spark, data_dir).groupBy("age")
            .agg(truncated_mean("num_friends").alias("avg_friends"))
            .orderBy("avg_friends", "age"))


def friends_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean friend count per exact name, ascending by that mean."""
    return (people_of(spark, data_dir).groupBy("name")
            .agg(truncated_mean("num_friends").alias("avg_friends"))
            .orderBy("avg_friends", "name"))


def people_age_range_sql(spark: SparkSession, data_dir: str, lo: int = 13,
                         hi: int = 19, view: str = "people") -> DataFrame:
    """People with ``lo <= age <= hi``, through SQL text on a named view; the
    bounds are bound parameters, never spliced into the text."""
    people_of(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT id, name, age, num_friends FROM {view} WHERE age BETWEEN :lo AND :hi",
        args={"lo": lo, "hi": hi})


def sorted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name, duplicates kept, in binary (code point) order."""
    return people_of(spark, data_dir).select("name").orderBy("name")


def younger_than(spark: SparkSession, data_dir: str, age: int = 21) -> DataFrame:
    """People strictly younger than ``age``, by age then id."""
    return people_of(spark, data_dir).filter(F.col("age") < age).orderBy("age", "id")


def count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """People rows per age, by age."""
    return count_by(people_of(spark, data_dir), "age").orderBy("age")


def shift_age(spark: SparkSession, data_dir: str, years: int = 10) -> DataFrame:
    """Each name with age plus ``years``, by the new age then name."""
    return (people_of(spark, data_dir)
            .select("name", (F.col("age") + years).alias("age"))
            .orderBy("age", "name"))


def friends_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend count statistics per ten-year age band."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (people_of(spark, data_dir).withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("people"),
        F.countDistinct("id").alias("distinct_ids"),
        F.min("num_friends").alias("min_friends"),
        F.max("num_friends").alias("max_friends"),
        F.avg("num_friends").alias("mean_friends")))


# DuckDB statements of the jobs above, used by tests as independent checks.
PEOPLE_CTE = r"""people AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS age,
         TRY_CAST(f[4] AS INTEGER) AS num_friends
  FROM (SELECT string_split(value, ',') AS f FROM friend_lines)
  WHERE len(f) >= 4 AND regexp_full_match(f[1], '-?[0-9]+')
    AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+'))"""

INGEST_PEOPLE_SQL = f"WITH {PEOPLE_CTE} SELECT * FROM people"
FRIENDS_BY_AGE_SQL = f"""WITH {PEOPLE_CTE}
SELECT age, CAST(sum(num_friends) // count(num_friends) AS BIGINT) AS avg_friends
FROM people GROUP BY age"""
FRIENDS_BY_NAME_SQL = f"""WITH {PEOPLE_CTE}
SELECT name, CAST(sum(num_friends) // count(num_friends) AS BIGINT) AS avg_friends
FROM people GROUP BY name"""
PEOPLE_AGE_RANGE_SQL_SQL = f"""WITH {PEOPLE_CTE}
SELECT * FROM people WHERE age BETWEEN 13 AND 19"""
SORTED_NAMES_SQL = f"WITH {PEOPLE_CTE} SELECT name FROM people"
YOUNGER_THAN_SQL = f"WITH {PEOPLE_CTE} SELECT * FROM people WHERE age < 21"
COUNT_BY_AGE_SQL = f"WITH {PEOPLE_CTE} SELECT age, count(*) AS n FROM people GROUP BY age"
SHIFT_AGE_SQL = f"WITH {PEOPLE_CTE} SELECT name, age + 10 AS age FROM people"
FRIENDS_BY_AGE_BAND_SQL = f"""WITH {PEOPLE_CTE}
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS band, count(*) AS people,
       count(DISTINCT id) AS distinct_ids, min(num_friends) AS min_friends,
       max(num_friends) AS max_friends, avg(num_friends) AS mean_friends
FROM people GROUP BY 1"""
