"""Weather jobs: landing, station extremes, daily ranges, precipitation.

Station keys are skewed (some stations report far more often); every job
here is a hash aggregate that merges partial results before the shuffle,
so a busy station costs one row per map task on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.time import tenths_celsius_to_fahrenheit
from tallyspark.plans.landing import land
from tallyspark.session import output_dir
from tallyspark.sources import readings as src
from tallyspark.sources.tables import read_table


def readings_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good readings ``(station, day, kind, tenths)``."""
    return src.readings(read_table(spark, data_dir, "weather_lines"))


def ingest_readings(spark: SparkSession, data_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Parse observation lines into station, day, element and value; land
    them with unusable lines quarantined with their raw text."""
    lines = read_table(spark, data_dir, "weather_lines")
    return land(spark, src.readings(lines), src.bad_reading_lines(lines),
                out_dir or output_dir(spark, "readings", source=data_dir),
                "station string, day date, kind string, tenths double")


def min_temperature_by_station(spark: SparkSession, data_dir: str,
                               kind: str = "TMIN") -> DataFrame:
    """Lowest reading of ``kind`` (exact case) per station in Fahrenheit,
    converted once after the minimum."""
    return (readings_of(spark, data_dir).filter(F.col("kind") == kind)
            .groupBy("station").agg(F.min("tenths").alias("t"))
            .select("station", tenths_celsius_to_fahrenheit(F.col("t")).alias("min_f")))


def max_temperature_by_station(spark: SparkSession, data_dir: str,
                               kind: str = "TMAX") -> DataFrame:
    """Highest reading of ``kind`` per station in Fahrenheit and the first
    day it was recorded.  The minimum of ``(-tenths, day)`` finds both in
    one aggregate."""
    best = F.min(F.struct((-F.col("tenths")).alias("neg"), F.col("day").alias("day")))
    return (readings_of(spark, data_dir).filter(F.col("kind") == kind)
            .groupBy("station").agg(best.alias("b"))
            .select("station",
                    tenths_celsius_to_fahrenheit(-F.col("b.neg")).alias("max_f"),
                    F.col("b.day").alias("first_day")))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's maximum lies from the station's mean maximum of the
    same calendar month over all years, in Celsius."""
    daily = (readings_of(spark, data_dir).filter(F.col("kind") == "TMAX")
             .groupBy("station", "day").agg((F.max("tenths") / 10).alias("max_c")))
    same_month = Window.partitionBy("station", F.month("day"))
    return (daily.withColumns({"normal_c": F.avg("max_c").over(same_month),
                               "normal_days": F.count(F.lit(1)).over(same_month)})
            .withColumn("anomaly_c", F.col("max_c") - F.col("normal_c")))


def station_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station extremes in Celsius, days covered per kind, first and last
    day over TMIN and TMAX readings."""
    is_min, is_max = F.col("kind") == "TMIN", F.col("kind") == "TMAX"
    return (readings_of(spark, data_dir).filter(is_min | is_max)
            .groupBy("station").agg(
                (F.min(F.when(is_min, F.col("tenths"))) / 10).alias("min_tmin_c"),
                (F.max(F.when(is_max, F.col("tenths"))) / 10).alias("max_tmax_c"),
                F.countDistinct(F.when(is_min, F.col("day"))).alias("tmin_days"),
                F.countDistinct(F.when(is_max, F.col("day"))).alias("tmax_days"),
                F.min("day").alias("first_day"),
                F.max("day").alias("last_day")))


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (station, day) with both kinds: largest TMAX, smallest TMIN and
    their difference in Celsius (negative values kept)."""
    is_min, is_max = F.col("kind") == "TMIN", F.col("kind") == "TMAX"
    daily = (readings_of(spark, data_dir).filter(is_min | is_max)
             .groupBy("station", "day").agg(
                 (F.max(F.when(is_max, F.col("tenths"))) / 10).alias("tmax_c"),
                 (F.min(F.when(is_min, F.col("tenths"))) / 10).alias("tmin_c")))
    return (daily.filter(F.col("tmax_c").isNotNull() & F.col("tmin_c").isNotNull())
            .withColumn("range_c", F.col("tmax_c") - F.col("tmin_c")))


def precipitation_by_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly precipitation total (mm) and wet days per station; repeated
    lines count once and a day's largest value is used."""
    daily = (readings_of(spark, data_dir).filter(F.col("kind") == "PRCP")
             .groupBy("station", "day").agg(F.max("tenths").alias("tenths")))
    return (daily.groupBy("station", F.year("day").alias("year")).agg(
        (F.sum("tenths") / 10).alias("total_mm"),
        F.count_if(F.col("tenths") > 0).alias("wet_days"),
        F.count(F.lit(1)).alias("days")))


# DuckDB statements of the jobs above, used by tests as independent checks.
READINGS_CTE = r"""readings AS (
  SELECT f[1] AS station, try_strptime(f[2], '%Y%m%d')::DATE AS day, f[3] AS kind,
         TRY_CAST(f[4] AS DOUBLE) AS tenths
  FROM (SELECT string_split(value, ',') AS f FROM weather_lines)
  WHERE len(f) >= 4 AND regexp_full_match(f[2], '[0-9]{8}')
    AND try_strptime(f[2], '%Y%m%d') IS NOT NULL
    AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND TRY_CAST(f[4] AS DOUBLE) <> -9999)"""

INGEST_READINGS_SQL = f"WITH {READINGS_CTE} SELECT * FROM readings"
MIN_TEMPERATURE_BY_STATION_SQL = f"""WITH {READINGS_CTE}
SELECT station, round((min(tenths) * 18 + 3200) / 100, 2) AS min_f
FROM readings WHERE kind = 'TMIN' GROUP BY station"""
MAX_TEMPERATURE_BY_STATION_SQL = f"""WITH {READINGS_CTE},
m AS (SELECT station, max(tenths) AS t FROM readings WHERE kind = 'TMAX' GROUP BY station)
SELECT m.station, round((m.t * 18 + 3200) / 100, 2) AS max_f, min(r.day) AS first_day
FROM m JOIN readings r ON r.station = m.station AND r.kind = 'TMAX' AND r.tenths = m.t
GROUP BY m.station, m.t"""
STATION_TEMPERATURE_SUMMARY_SQL = f"""WITH {READINGS_CTE}
SELECT station,
       min(tenths) FILTER (WHERE kind = 'TMIN') / 10 AS min_tmin_c,
       max(tenths) FILTER (WHERE kind = 'TMAX') / 10 AS max_tmax_c,
       count(DISTINCT day) FILTER (WHERE kind = 'TMIN') AS tmin_days,
       count(DISTINCT day) FILTER (WHERE kind = 'TMAX') AS tmax_days,
       min(day) AS first_day, max(day) AS last_day
FROM readings WHERE kind IN ('TMIN', 'TMAX') GROUP BY station"""
DAILY_TEMPERATURE_RANGE_SQL = f"""WITH {READINGS_CTE},
d AS (SELECT station, day,
             max(tenths) FILTER (WHERE kind = 'TMAX') / 10 AS tmax_c,
             min(tenths) FILTER (WHERE kind = 'TMIN') / 10 AS tmin_c
      FROM readings WHERE kind IN ('TMIN', 'TMAX') GROUP BY station, day)
SELECT station, day, tmax_c, tmin_c, tmax_c - tmin_c AS range_c
FROM d WHERE tmax_c IS NOT NULL AND tmin_c IS NOT NULL"""
PRECIPITATION_BY_STATION_YEAR_SQL = f"""WITH {READINGS_CTE},
d AS (SELECT station, day, max(tenths) AS t FROM readings WHERE kind = 'PRCP'
      GROUP BY station, day)
SELECT station, CAST(year(day) AS INTEGER) AS year, sum(t) / 10 AS total_mm,
       count(*) FILTER (WHERE t > 0) AS wet_days, count(*) AS days
FROM d GROUP BY station, year(day)"""


def station_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station (first field of the raw line): lines, usable readings,
    unusable lines by reason, and lines that repeat an earlier line
    exactly."""
    parsed = src.parse_readings(read_table(spark, data_dir, "weather_lines")).withColumn(
        "station_field", F.split(F.col("value"), ",", -1).getItem(0))
    per_station = parsed.groupBy(F.col("station_field").alias("station")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("good"),
        F.count_if(F.col("reason") == "fewer_than_four_fields").alias("short_lines"),
        F.count_if(F.col("reason") == "bad_day").alias("bad_day"),
        F.count_if(F.col("reason") == "bad_value").alias("bad_value"),
        F.count_if(F.col("reason") == "missing_value").alias("missing_value"))
    repeats = (parsed.groupBy("station_field", "value").agg(F.count(F.lit(1)).alias("c"))
               .groupBy(F.col("station_field").alias("station"))
               .agg(F.sum(F.col("c") - 1).alias("repeated_lines")))
    return per_station.join(repeats, "station").select(
        "station", "lines", "good", "short_lines", "bad_day", "bad_value", "missing_value",
        F.col("repeated_lines").cast("bigint"))


STATION_DATA_QUALITY_SQL = r"""
WITH p AS (
  SELECT value, string_split(value, ',') AS f FROM weather_lines),
c AS (
  SELECT value, f[1] AS station,
         CASE WHEN len(f) < 4 THEN 'short'
              WHEN NOT regexp_full_match(f[2], '[0-9]{8}') OR try_strptime(f[2], '%Y%m%d') IS NULL
                THEN 'day'
              WHEN NOT regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'value'
              WHEN TRY_CAST(f[4] AS DOUBLE) = -9999 THEN 'missing' END AS reason
  FROM p),
r AS (SELECT station, sum(c - 1) AS repeated FROM
        (SELECT station, value, count(*) AS c FROM c GROUP BY 1, 2) GROUP BY 1)
SELECT c.station, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS good,
       count(*) FILTER (WHERE reason = 'short') AS short_lines,
       count(*) FILTER (WHERE reason = 'day') AS bad_day,
       count(*) FILTER (WHERE reason = 'value') AS bad_value,
       count(*) FILTER (WHERE reason = 'missing') AS missing_value,
       CAST(max(r.repeated) AS BIGINT) AS repeated_lines
FROM c JOIN r USING (station) GROUP BY c.station
"""

TEMPERATURE_ANOMALIES_SQL = f"""WITH {READINGS_CTE},
d AS (SELECT station, day, max(tenths) / 10 AS max_c FROM readings WHERE kind = 'TMAX' GROUP BY station, day),
n AS (SELECT station, month(day) AS month, avg(max_c) AS normal_c, count(*) AS normal_days FROM d GROUP BY ALL)
SELECT d.station, day, max_c, normal_c, normal_days, max_c - normal_c AS anomaly_c
FROM d JOIN n ON d.station IS NOT DISTINCT FROM n.station AND month(day) = month"""
