"""Jobs over the ratings log: landing, counts, rankings and summaries.

Every job starts from the valid lines (rating 1-5, time set); the filter is
pushed into the Parquet scan.  Keyed counts and sums aggregate partially in
each map task, so the hot movie costs one row per task on the wire.  Where
a per-movie or per-user result meets a dimension table it is aggregated
first and joined after, so the join sees one row per key instead of every
rating line.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.time import utc_date, utc_month
from tallyspark.operators.lookup import attach_to_bounded
from tallyspark.operators.ranking import top_k, top_k_per_group
from tallyspark.operators.stats import count_by
from tallyspark.session import output_dir
from tallyspark.sources import catalogue
from tallyspark.sources.profiles import normalised_profiles
from tallyspark.sources.ratings import (land_ratings, ratings_table,
                                        read_landed_ratings, valid_ratings)
from tallyspark.sources.tables import read_table

log = logging.getLogger(__name__)

# The movie that holds about a tenth of all rating lines.
HOT_MOVIE = 17


def ingest_ratings(spark: SparkSession, data_dir: str,
                   out_dir: str | None = None) -> DataFrame:
    """Validate the ratings log, quarantine bad rows with a reason and land
    the valid rows as a table partitioned by ``year_month``.

    Returns the landed table.  Rerunning replaces only the months present.
    """
    out_dir = out_dir or output_dir(spark, "ratings", source=data_dir)
    land_ratings(ratings_table(spark, data_dir), f"{out_dir}/valid",
                 f"{out_dir}/quarantine")
    return read_landed_ratings(spark, f"{out_dir}/valid")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines per star value, ascending by star."""
    return count_by(valid_ratings(spark, data_dir), "rating").orderBy("rating")


def movie_popularity_of(ratings: DataFrame) -> DataFrame:
    """Rating lines per movie (not distinct users)."""
    return count_by(ratings, "movie_id")


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines per movie, most rated first, ties by movie id."""
    return (movie_popularity_of(valid_ratings(spark, data_dir))
            .orderBy(F.desc("n"), "movie_id"))


def top_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most rated movies with their catalogue titles."""
    counts = movie_popularity_of(valid_ratings(spark, data_dir))
    best = top_k(counts, k, [F.desc("n"), F.asc("movie_id")])
    titles = catalogue.movie_titles(read_table(spark, data_dir, "movie_lines"))
    return (attach_to_bounded(best, titles, "movie_id")
            .select("rank", "movie_id", "title", "n").orderBy("rank"))


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct rating event with its first line and copies."""
    return (valid_ratings(spark, data_dir)
            .groupBy("user_id", "movie_id", "rating", "rated_at")
            .agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies"))
            .select("line_no", "user_id", "movie_id", "rating", "rated_at", "copies"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie volume, distinct raters, mean, spread and time range."""
    stats = (valid_ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("user_id").alias("raters"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at")))
    titles = catalogue.movie_titles(read_table(spark, data_dir, "movie_lines"))
    return (stats.join(titles, "movie_id", "left")
            .select("movie_id", "title", "n", "raters", "mean_rating",
                    "stddev_rating", "first_at", "last_at"))


def user_activity_of(ratings: DataFrame) -> DataFrame:
    """Per-user lines, distinct movies, mean rating, time range, active days.

    Movies and days are counted apart: distinct counts of two columns in one
    pass would hold the keys of both in the memory of a task.
    """
    by_movie = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"),
        F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"))
    by_day = ratings.select("user_id", utc_date(F.col("rated_at")).alias("day")).distinct()
    movies = by_movie.groupBy("user_id").agg(
        F.sum("n").alias("n"), F.count("movie_id").alias("movies"), F.sum("total").alias("total"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    days = by_day.groupBy("user_id").agg(F.count("day").alias("active_days"))
    return movies.unionByName(days, allowMissingColumns=True).groupBy("user_id").agg(
        F.sum("n").alias("n"), F.sum("movies").alias("movies"), (F.sum("total") / F.sum("n")).alias("mean_rating"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.sum("active_days").alias("active_days"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity summary over valid ratings."""
    return user_activity_of(valid_ratings(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str,
                         hot_movie: int = HOT_MOVIE) -> DataFrame:
    """Monthly volume, mean rating, active users and movies, and the share
    of lines on the hot movie; months by event time."""
    return (valid_ratings(spark, data_dir)
            .withColumn("month", utc_month(F.col("rated_at")))
            .groupBy("month").agg(
                F.count(F.lit(1)).alias("n"),
                F.avg("rating").alias("mean_rating"),
                F.countDistinct("user_id").alias("users"),
                F.countDistinct("movie_id").alias("movies"),
                F.avg((F.col("movie_id") == hot_movie).cast("double")).alias("share_hot"))
            .orderBy("month"))


def user_star_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user count of lines at each star value, one column per star."""
    stars = [1, 2, 3, 4, 5]
    pivoted = (valid_ratings(spark, data_dir).groupBy("user_id")
               .pivot("rating", stars).count().fillna(0))
    cols = [F.col(str(s)).cast("bigint").alias(f"stars_{s}") for s in stars]
    total = sum((F.col(str(s)) for s in stars), F.lit(0)).cast("bigint")
    return pivoted.select("user_id", *cols, total.alias("total"))


def daily_top_movies(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most rated movies of each UTC day, ties by movie id."""
    daily = count_by(valid_ratings(spark, data_dir)
                     .withColumn("day", utc_date(F.col("rated_at"))), "day", "movie_id")
    return (top_k_per_group(daily, ["day"], k, [F.desc("n"), F.asc("movie_id")])
            .select("day", "rank", "movie_id", "n"))


def monthly_movie_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's dense popularity rank per month and its change from the
    calendar month before."""
    monthly = count_by(valid_ratings(spark, data_dir)
                       .withColumn("month_start", F.trunc(utc_date(F.col("rated_at")), "month")),
                       "month_start", "movie_id")
    ranked = monthly.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("month_start")
                                    .orderBy(F.desc("n"))).cast("int"))
    prev = ranked.select(F.add_months("month_start", 1).alias("month_start"), "movie_id",
                         F.col("rank").alias("prev_rank"))
    return (ranked.join(prev, ["month_start", "movie_id"], "left")
            .select(F.date_format("month_start", "yyyy-MM").alias("month"), "movie_id",
                    "n", "rank", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).alias("rank_change")))


def ratings_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of lines failing each quality and referential check.

    The three row checks and the two repeat checks come from one scan and
    two grouped passes; the two referential checks aggregate per movie and
    per user before the anti-joins, so the joins see one row per key.
    """
    raw = ratings_table(spark, data_dir)
    row_checks = raw.agg(
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5))
        .alias("rating_out_of_range"),
        F.count_if(F.col("rated_at").isNull()).alias("null_rated_at"))
    row_checks = row_checks.selectExpr(
        "stack(3, 'null_rating', null_rating, 'rating_out_of_range', rating_out_of_range,"
        " 'null_rated_at', null_rated_at) as (check, n)")
    valid = valid_ratings(spark, data_dir)
    repeated = (valid.groupBy("user_id", "movie_id", "rating", "rated_at")
                .agg(F.count(F.lit(1)).alias("c"))
                .agg(F.lit("repeated_line").alias("check"), F.sum(F.col("c") - 1).alias("n")))
    rerated = (valid.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("c"))
               .agg(F.lit("rerated_pair").alias("check"), F.sum(F.col("c") - 1).alias("n")))
    titles = catalogue.movie_titles(read_table(spark, data_dir, "movie_lines"))
    unknown_movie = (count_by(valid, "movie_id").join(titles, "movie_id", "left_anti")
                     .agg(F.lit("unknown_movie").alias("check"), F.sum("n").alias("n")))
    profiles = read_table(spark, data_dir, "viewer_profiles").select("user_id")
    unknown_user = (count_by(valid, "user_id").join(profiles, "user_id", "left_anti")
                    .agg(F.lit("unknown_user").alias("check"), F.sum("n").alias("n")))
    checks = row_checks
    for part in (repeated, rerated, unknown_movie, unknown_user):
        checks = checks.unionByName(part)
    return checks.select("check", F.coalesce(F.col("n").cast("bigint"), F.lit(0)).alias("n"))


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, distinct rated movies and mean rating per catalogue genre.

    Ratings are reduced to one row per movie before meeting the genre
    table, so the hot movie never skews the join.
    """
    per_movie = (valid_ratings(spark, data_dir).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    genres = catalogue.movie_genres(read_table(spark, data_dir, "movie_lines"))
    return (per_movie.join(genres, "movie_id")
            .groupBy("genre").agg(F.count(F.lit(1)).alias("movies"),
                                  F.sum("n").alias("n"),
                                  (F.sum("s") / F.sum("n")).alias("mean_rating")))


def _per_user_ratings(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Valid ratings reduced to ``(user_id, *extra, n, s)``: line count and
    rating sum per user (and extra keys)."""
    return (valid_ratings(spark, data_dir).groupBy("user_id", *extra)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))


def ratings_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, distinct raters and mean rating per occupation and gender;
    ratings of users without a profile form the null group."""
    per_user = _per_user_ratings(spark, data_dir)
    profiles = normalised_profiles(read_table(spark, data_dir, "viewer_profiles"))
    return (per_user.join(profiles, "user_id", "left")
            .groupBy("occupation", "gender")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("users"),
                 (F.sum("s") / F.sum("n")).alias("mean_rating")))


def ratings_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and mean rating per (age band, star) with band subtotals and a
    grand total (a rollup); ``level`` tells detail, band and all apart."""
    per_user = _per_user_ratings(spark, data_dir, "rating")
    profiles = normalised_profiles(read_table(spark, data_dir, "viewer_profiles"))
    level = (F.when(F.grouping_id() == 0, F.lit("detail"))
             .when(F.grouping_id() == 1, F.lit("band")).otherwise(F.lit("all")))
    return (per_user.join(profiles.select("user_id", "age_band"), "user_id", "left")
            .rollup("age_band", "rating")
            .agg(level.alias("level"), F.sum("n").alias("n"),
                 (F.sum("s") / F.sum("n")).alias("mean_rating"))
            .select("level", "age_band", "rating", "n", "mean_rating"))


def stratified_sample_of(ratings: DataFrame, fractions: dict[int, float],
                         seed: int) -> DataFrame:
    """Keep each line independently with its star value's probability.

    The keep decision is a hash of the line number and the seed, so the
    same seed and input give the same rows however the data is
    partitioned.
    """
    unit = (F.pmod(F.xxhash64(F.col("line_no"), F.lit(seed)), F.lit(1 << 53))
            / float(1 << 53))
    threshold = F.lit(0.0)
    for star, fraction in fractions.items():
        threshold = F.when(F.col("rating") == star, F.lit(float(fraction))).otherwise(threshold)
    return ratings.filter(unit < threshold)


def stratified_rating_sample(spark: SparkSession, data_dir: str,
                             fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Reproducible sample of valid ratings, the same fraction per star."""
    fractions = {star: fraction for star in (1, 2, 3, 4, 5)}
    return stratified_sample_of(valid_ratings(spark, data_dir), fractions, seed)


def distinct_raters_approx(spark: SparkSession, data_dir: str,
                           lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct raters per movie from mergeable HLL sketches.

    Sketches stay sparse for movies with few raters (near-exact counts and
    little memory) and grow to ``2**lg_config_k`` registers only for busy
    movies; partial sketches merge before the shuffle.
    """
    return (valid_ratings(spark, data_dir).groupBy("movie_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
                 .alias("raters_est")))


def heavy_hitter_movies_approx(spark: SparkSession, data_dir: str, k: int = 20,
                               max_items_tracked: int = 10_000) -> DataFrame:
    """Approximate line counts of the k most rated movies from a bounded
    frequent-items sketch (one fixed-size sketch per task, merged once).

    Counts may be off by a thousandth of all lines, so only movies with an
    estimate of at least twice that are reported."""
    top = valid_ratings(spark, data_dir).agg(
        F.expr(f"approx_top_k(movie_id, {k}, {max_items_tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (top.select("n", F.explode("top").alias("t")).filter(F.col("t.count") >= F.col("n") / 500)
            .select(F.col("t.item").alias("movie_id"), F.col("t.count").cast("bigint").alias("n_est")))


def user_activity_quantiles_approx(spark: SparkSession, data_dir: str,
                                   qs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99),
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of ratings per user (rank error 1/accuracy)."""
    per_user = count_by(valid_ratings(spark, data_dir), "user_id")
    est = per_user.agg(F.percentile_approx("n", list(qs), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "n_est")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("n_est").cast("bigint"))


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users whose first rating fell into a month, how many rate again
    0, 1, 2, ... months later; months without any appear with 0.

    Users are reduced to their distinct active months before the shuffle, so
    heavy raters cost one row per month.
    """
    month = F.year(utc_date(F.col("rated_at"))) * 12 + F.month(utc_date(F.col("rated_at"))) - 1
    active = valid_ratings(spark, data_dir).select("user_id", month.alias("month")).distinct()
    since = active.withColumn("first", F.min("month").over(Window.partitionBy("user_id")))
    # From here on there is one row per pair of months, then one per month.
    counts = since.groupBy("first", "month").agg(F.count(F.lit(1)).alias("n"))
    cohorts = counts.groupBy("first").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("active"), F.max("month").alias("latest"))
    last = F.max("latest").over(Window.partitionBy())
    rows = cohorts.withColumn("last", last).select(
        "first", "active", F.explode(F.sequence(F.col("first"), F.col("last"))).alias("month"))
    users, active_users = F.col("active")[F.col("first")], F.coalesce(F.col("active")[F.col("month")], F.lit(0))
    name = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return rows.select(name.alias("cohort"), (F.col("month") - F.col("first")).alias("months_since"),
                       users.alias("cohort_users"), active_users.alias("active_users"),
                       (active_users / users).alias("retention"))


def top_movies_by_mean(spark: SparkSession, data_dir: str, min_raters: int = 100,
                       k: int = 20) -> DataFrame:
    """Best mean rating among movies with at least ``min_raters`` current
    ratings (latest line per user and movie), with titles."""
    from tallyspark.operators.merge import latest_per_pair
    latest = latest_per_pair(valid_ratings(spark, data_dir))
    stats = (latest.groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("raters"), F.avg("rating").alias("mean_rating"))
             .filter(F.col("raters") >= min_raters))
    best = top_k(stats, k, [F.desc("mean_rating"), F.desc("raters"), F.asc("movie_id")])
    titles = catalogue.movie_titles(read_table(spark, data_dir, "movie_lines"))
    return (attach_to_bounded(best, titles, "movie_id")
            .select("rank", "movie_id", "title", "raters", "mean_rating").orderBy("rank"))


# DuckDB statements of the jobs above, used by tests as independent checks.
# They read the raw tables registered as views under their own names.
VALID_RATINGS_CTE = """valid AS (
  SELECT line_no, user_id, movie_id, rating, rated_at FROM movie_ratings
  WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL)"""

INGEST_RATINGS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT *, strftime(timezone('UTC', rated_at), '%Y-%m') AS year_month FROM valid
"""

RATING_HISTOGRAM_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT rating, count(*) AS n FROM valid GROUP BY rating ORDER BY rating
"""

MOVIE_POPULARITY_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(*) AS n FROM valid GROUP BY movie_id ORDER BY n DESC, movie_id
"""

TOP_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE},
titles AS ({{titles}}),
counts AS (SELECT movie_id, count(*) AS n FROM valid GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, c.movie_id) AS INTEGER) AS rank,
       c.movie_id, t.title, n
FROM counts c LEFT JOIN titles t USING (movie_id)
ORDER BY n DESC, c.movie_id LIMIT 10
"""

DEDUPE_RATINGS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT min(line_no) AS line_no, user_id, movie_id, rating, rated_at, count(*) AS copies
FROM valid GROUP BY user_id, movie_id, rating, rated_at
"""

MOVIE_RATING_STATS_SQL = f"""
WITH {VALID_RATINGS_CTE},
titles AS ({{titles}})
SELECT v.movie_id, t.title, count(*) AS n, count(DISTINCT user_id) AS raters,
       avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM valid v LEFT JOIN titles t USING (movie_id)
GROUP BY v.movie_id, t.title
"""

USER_ACTIVITY_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at,
       count(DISTINCT CAST(timezone('UTC', rated_at) AS DATE)) AS active_days
FROM valid GROUP BY user_id
"""

MONTHLY_RATING_TREND_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT strftime(timezone('UTC', rated_at), '%Y-%m') AS month, count(*) AS n,
       avg(rating) AS mean_rating, count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) AS movies,
       avg(CASE WHEN movie_id = 17 THEN 1.0 ELSE 0.0 END) AS share_hot
FROM valid GROUP BY 1 ORDER BY 1
"""

USER_STAR_PIVOT_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id,
       count(*) FILTER (WHERE rating = 1) AS stars_1,
       count(*) FILTER (WHERE rating = 2) AS stars_2,
       count(*) FILTER (WHERE rating = 3) AS stars_3,
       count(*) FILTER (WHERE rating = 4) AS stars_4,
       count(*) FILTER (WHERE rating = 5) AS stars_5,
       count(*) AS total
FROM valid GROUP BY user_id
"""

DAILY_TOP_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE},
daily AS (SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, movie_id, count(*) AS n
          FROM valid GROUP BY 1, 2),
ranked AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, movie_id)
                            AS INTEGER) AS rank, movie_id, n FROM daily)
SELECT * FROM ranked WHERE rank <= 3
"""

MONTHLY_MOVIE_RANK_SQL = f"""
WITH {VALID_RATINGS_CTE},
monthly AS (SELECT date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) AS m,
                   movie_id, count(*) AS n FROM valid GROUP BY 1, 2),
ranked AS (SELECT m, movie_id, n,
                  CAST(dense_rank() OVER (PARTITION BY m ORDER BY n DESC) AS INTEGER) AS rank
           FROM monthly)
SELECT strftime(a.m, '%Y-%m') AS month, a.movie_id, a.n, a.rank, b.rank AS prev_rank,
       b.rank - a.rank AS rank_change
FROM ranked a LEFT JOIN ranked b
  ON b.movie_id = a.movie_id AND b.m = a.m - INTERVAL 1 MONTH
"""

RATINGS_INTEGRITY_REPORT_SQL = f"""
WITH {VALID_RATINGS_CTE},
titles AS ({{titles}}),
checks AS (
  SELECT 'null_rating' AS "check", count(*) FILTER (WHERE rating IS NULL) AS n FROM movie_ratings
  UNION ALL SELECT 'rating_out_of_range',
    count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5) FROM movie_ratings
  UNION ALL SELECT 'null_rated_at', count(*) FILTER (WHERE rated_at IS NULL) FROM movie_ratings
  UNION ALL SELECT 'repeated_line', count(*) - (SELECT count(*) FROM
    (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM valid)) FROM valid
  UNION ALL SELECT 'rerated_pair', count(*) - (SELECT count(*) FROM
    (SELECT DISTINCT user_id, movie_id FROM valid)) FROM valid
  UNION ALL SELECT 'unknown_movie', count(*) FROM valid
    WHERE movie_id NOT IN (SELECT movie_id FROM titles)
  UNION ALL SELECT 'unknown_user', count(*) FROM valid
    WHERE user_id NOT IN (SELECT user_id FROM viewer_profiles))
SELECT "check", CAST(n AS BIGINT) AS n FROM checks
"""

GENRE_POPULARITY_SQL = f"""
WITH {VALID_RATINGS_CTE},
genres AS ({{genres}})
SELECT g.genre, count(DISTINCT v.movie_id) AS movies, count(*) AS n, avg(rating) AS mean_rating
FROM valid v JOIN genres g USING (movie_id) GROUP BY g.genre
"""

PROFILES_CTE = """profiles AS (
  SELECT user_id,
         CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) END AS gender,
         lower(trim(occupation)) AS occupation,
         CASE WHEN age IS NOT NULL THEN
           CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR) || '-' ||
           CAST(CAST(floor(age / 10) * 10 + 9 AS BIGINT) AS VARCHAR) END AS age_band
  FROM viewer_profiles)"""

RATINGS_BY_OCCUPATION_SQL = f"""
WITH {VALID_RATINGS_CTE}, {PROFILES_CTE}
SELECT p.occupation, p.gender, count(*) AS n, count(DISTINCT v.user_id) AS users,
       avg(rating) AS mean_rating
FROM valid v LEFT JOIN profiles p USING (user_id) GROUP BY p.occupation, p.gender
"""

RATINGS_BY_AGE_BAND_SQL = f"""
WITH {VALID_RATINGS_CTE}, {PROFILES_CTE}
SELECT CASE grouping(p.age_band, v.rating) WHEN 0 THEN 'detail' WHEN 1 THEN 'band'
            ELSE 'all' END AS level,
       p.age_band, v.rating, count(*) AS n, avg(v.rating) AS mean_rating
FROM valid v LEFT JOIN profiles p USING (user_id)
GROUP BY ROLLUP (p.age_band, v.rating)
"""

TOP_MOVIES_BY_MEAN_SQL = f"""
WITH {VALID_RATINGS_CTE},
titles AS ({{titles}}),
latest AS (SELECT user_id, movie_id, arg_max(rating, line_no) AS rating
           FROM valid GROUP BY user_id, movie_id),
stats AS (SELECT movie_id, count(*) AS raters, avg(rating) AS mean_rating
          FROM latest GROUP BY movie_id HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, raters DESC, s.movie_id) AS INTEGER)
         AS rank, s.movie_id, t.title, raters, mean_rating
FROM stats s LEFT JOIN titles t USING (movie_id)
ORDER BY mean_rating DESC, raters DESC, s.movie_id LIMIT 20
"""


def _with_catalogue(sql: str) -> str:
    from tallyspark.plans.catalogue import CATALOGUE_GENRES_SQL, CATALOGUE_TITLES_SQL
    return sql.replace("{titles}", CATALOGUE_TITLES_SQL).replace(
        "{genres}", CATALOGUE_GENRES_SQL)


TOP_MOVIES_SQL = _with_catalogue(TOP_MOVIES_SQL)
MOVIE_RATING_STATS_SQL = _with_catalogue(MOVIE_RATING_STATS_SQL)
RATINGS_INTEGRITY_REPORT_SQL = _with_catalogue(RATINGS_INTEGRITY_REPORT_SQL)
GENRE_POPULARITY_SQL = _with_catalogue(GENRE_POPULARITY_SQL)
TOP_MOVIES_BY_MEAN_SQL = _with_catalogue(TOP_MOVIES_BY_MEAN_SQL)


def movie_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres that appear together on rated movies: per unordered genre
    pair, the rated movies carrying both and their valid rating lines.
    A movie has at most 19 genres, so it adds at most 171 pairs."""
    per_movie = count_by(valid_ratings(spark, data_dir), "movie_id")
    genres = catalogue.movie_genres(read_table(spark, data_dir, "movie_lines"))
    rated = genres.join(per_movie, "movie_id")
    pairs = (rated.alias("g1").join(rated.alias("g2"), "movie_id")
             .filter(F.col("g1.genre") < F.col("g2.genre"))
             .select(F.col("g1.genre").alias("genre_a"), F.col("g2.genre").alias("genre_b"),
                     F.col("g1.n").alias("n")))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("movies"),
                                                  F.sum("n").alias("n"))


MOVIE_GENRE_PAIRS_SQL = _with_catalogue(f"""
WITH {VALID_RATINGS_CTE},
genres AS ({{genres}}),
per_movie AS (SELECT movie_id, count(*) AS n FROM valid GROUP BY movie_id),
rated AS (SELECT g.movie_id, g.genre, p.n FROM genres g JOIN per_movie p USING (movie_id))
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies, CAST(sum(a.n) AS BIGINT) AS n
FROM rated a JOIN rated b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
""")


def rating_drift_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and UTC month with ratings: lines, mean rating, and the
    change of the mean from the calendar month before (null when the movie
    had no ratings then)."""
    monthly = (valid_ratings(spark, data_dir)
               .withColumn("month_start", F.trunc(utc_date(F.col("rated_at")), "month"))
               .groupBy("month_start", "movie_id")
               .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")))
    prev = monthly.select(F.add_months("month_start", 1).alias("month_start"), "movie_id",
                          F.col("mean_rating").alias("prev_mean"))
    return (monthly.join(prev, ["month_start", "movie_id"], "left")
            .select("movie_id", F.date_format("month_start", "yyyy-MM").alias("month"), "n",
                    "mean_rating", (F.col("mean_rating") - F.col("prev_mean")).alias("change")))


RATING_DRIFT_BY_MOVIE_SQL = f"""
WITH {VALID_RATINGS_CTE},
monthly AS (SELECT date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) AS m, movie_id,
                   count(*) AS n, avg(rating) AS mean_rating FROM valid GROUP BY 1, 2)
SELECT a.movie_id, strftime(a.m, '%Y-%m') AS month, a.n, a.mean_rating,
       a.mean_rating - b.mean_rating AS change
FROM monthly a LEFT JOIN monthly b ON b.movie_id = a.movie_id AND b.m = a.m - INTERVAL 1 MONTH
"""

RATER_RETENTION_SQL = f"""
WITH {VALID_RATINGS_CTE},
m AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', rated_at))::DATE AS month FROM valid),
f AS (SELECT user_id, min(month) AS first FROM m GROUP BY user_id),
c AS (SELECT first, count(*) AS users FROM f GROUP BY first),
g AS (SELECT first, users, CAST(unnest(range(0, date_diff('month', first, (SELECT max(month) FROM m)) + 1)) AS INTEGER) AS since FROM c),
a AS (SELECT first, CAST(date_diff('month', first, month) AS INTEGER) AS since, count(*) AS n
      FROM m JOIN f USING (user_id) GROUP BY ALL)
SELECT strftime(first, '%Y-%m') AS cohort, since AS months_since, users AS cohort_users,
       coalesce(n, 0) AS active_users, coalesce(n, 0) / users AS retention
FROM g LEFT JOIN a USING (first, since)
"""
