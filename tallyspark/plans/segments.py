"""Audience segments: viewers grouped by the genres they prefer."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.runs import add_run
from tallyspark.session import checkpoint_dir, output_dir
from tallyspark.sources import catalogue
from tallyspark.sources.ratings import valid_ratings
from tallyspark.sources.tables import read_table

MAX_STARTS = 10


def viewer_tastes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, taste``: for each genre, how far the user's mean rating of
    its movies lies above the mean of all the user's ratings; 0 for a genre
    that the user never rated.  ``movies`` has ``movie_id, genres``."""
    rated = ratings.join(movies.select("movie_id", "genres"), "movie_id", "left")
    has = [F.array_contains("genres", genre) for genre in catalogue.GENRES]
    sums = rated.groupBy("user_id").agg(
        F.avg("rating").alias("mean"),
        *(F.avg(F.when(own, F.col("rating"))).alias(f"g{i}") for i, own in enumerate(has)))
    return sums.select("user_id", F.array(*(F.coalesce(F.col(f"g{i}") - F.col("mean"), F.lit(0.0))
                                            for i in range(len(has)))).alias("taste"))


def segment(points: DataFrame, column: str, k: int, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Divide ``points`` into ``k`` segments of similar ``column`` vectors.

    Returns the points with ``segment`` (from 1) and ``distance`` from their
    segment's centre, and the centres as ``segment, centre``.  Of ``k``
    different vectors or fewer, each is a segment of its own.  A start that
    ends with an empty segment is given up for the next one.
    """
    spark = points.sparkSession
    checkpoint_dir(spark)
    rows = points.withColumn("_vector", array_to_vector(column)).checkpoint()
    different = [row[0] for row in rows.select(column).distinct().limit(k + 1).collect()]
    if len(different) <= k:
        known = spark.createDataFrame(list(enumerate(different, 1)), "segment int, centre array<double>")
        placed = points.join(F.broadcast(known), F.col(column) == F.col("centre")).drop("centre")
        return placed.withColumn("distance", F.lit(0.0)), known
    for start in range(MAX_STARTS):
        model = KMeans(k=k, seed=seed + start, maxIter=300, tol=1e-9, featuresCol="_vector",
                       predictionCol="_segment").fit(rows)
        placed = model.transform(rows).withColumn("segment", F.col("_segment") + 1).drop("_segment", "_vector").checkpoint()
        size = placed.select(F.size(column)).first()[0]
        centres = placed.groupBy("segment").agg(F.array(*(F.avg(F.get(column, F.lit(i))) for i in range(size))).alias("centre"))
        found = centres.collect()
        if len(found) == k:
            break
    else:
        raise RuntimeError(f"no start gave {k} segments")
    known = spark.createDataFrame(found, centres.schema)
    squares = F.zip_with(column, "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))
    return placed.join(F.broadcast(known), "segment").withColumn("distance", distance).drop("centre"), known


def viewer_taste_segments(spark: SparkSession, data_dir: str, k: int = 8, out_dir: str | None = None) -> DataFrame:
    """Every rater's audience segment by taste, with the distance from the
    segment's centre.  The centres go to ``out_dir``, one column for each
    genre."""
    movies = catalogue.movie_details(read_table(spark, data_dir, "movie_lines"))
    placed, centres = segment(viewer_tastes(valid_ratings(spark, data_dir), movies), "taste", k)
    named = (F.get("centre", F.lit(i)).alias(genre) for i, genre in enumerate(catalogue.GENRES))
    add_run(centres.select("segment", *named), out_dir or output_dir(spark, "taste_segments", source=data_dir))
    return placed.select("user_id", "segment", "distance")
