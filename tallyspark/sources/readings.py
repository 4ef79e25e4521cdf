"""Weather observations: ``station,yyyymmdd,element,value,...`` lines.

A line is bad when it has fewer than four fields, an unparseable day, or a
value that is empty, not a number or the missing-value sentinel -9999.  The
element is kept exactly as written (``tmin`` is not ``TMIN``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.parse import field, fields, parse_number
from tallyspark.sources.quarantine import bad_lines, good_rows

READING_COLUMNS = ["station", "day", "kind", "tenths"]
# Value written by stations for a missing observation.
MISSING_VALUE = -9999.0


def parse_readings(lines: DataFrame) -> DataFrame:
    """Typed columns and ``reason`` for each observation line."""
    parts = fields(F.col("value"), ",")
    day_text = field(parts, 1)
    parsed = lines.select(
        "value",
        field(parts, 0).alias("station"),
        F.when(day_text.rlike(r"^[0-9]{8}$"),
               F.try_to_date(day_text, "yyyyMMdd")).alias("day"),
        field(parts, 2).alias("kind"),
        parse_number(field(parts, 3)).alias("tenths"),
        F.size(parts).alias("n_fields"))
    reason = (F.when(F.col("n_fields") < 4, F.lit("fewer_than_four_fields"))
              .when(F.col("day").isNull(), F.lit("bad_day"))
              .when(F.col("tenths").isNull(), F.lit("bad_value"))
              .when(F.col("tenths") == MISSING_VALUE, F.lit("missing_value")))
    return parsed.withColumn("reason", reason)


def readings(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Good readings ``(station, day, kind, tenths)``."""
    return good_rows(parse_readings(lines), READING_COLUMNS, on_error)


def bad_reading_lines(lines: DataFrame) -> DataFrame:
    """Unusable observation lines with their raw text and reason."""
    return bad_lines(parse_readings(lines))
