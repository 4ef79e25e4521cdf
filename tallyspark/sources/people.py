"""Friends list: ``id,name,age,num_friends`` lines to typed people rows.

Fields after the fourth are ignored.  A line is bad when it has fewer than
four fields or when id, age or friend count is not strict integer text; the
name is kept exactly as written.  Repeated ids and lines are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.parse import field, fields, parse_int, parse_long
from tallyspark.sources.quarantine import bad_lines, good_rows

PEOPLE_COLUMNS = ["id", "name", "age", "num_friends"]


def parse_people(lines: DataFrame) -> DataFrame:
    """Typed columns and ``reason`` for each friends-list line."""
    parts = fields(F.col("value"), ",")
    parsed = lines.select(
        "value",
        parse_long(field(parts, 0)).alias("id"),
        field(parts, 1).alias("name"),
        parse_int(field(parts, 2)).alias("age"),
        parse_int(field(parts, 3)).alias("num_friends"),
        F.size(parts).alias("n_fields"))
    reason = (F.when(F.col("n_fields") < 4, F.lit("fewer_than_four_fields"))
              .when(F.col("id").isNull(), F.lit("bad_id"))
              .when(F.col("age").isNull(), F.lit("bad_age"))
              .when(F.col("num_friends").isNull(), F.lit("bad_num_friends")))
    return parsed.withColumn("reason", reason)


def people(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Good people rows ``(id, name, age, num_friends)``."""
    return good_rows(parse_people(lines), PEOPLE_COLUMNS, on_error)


def bad_people_lines(lines: DataFrame) -> DataFrame:
    """Malformed friends-list lines with their raw text and reason."""
    return bad_lines(parse_people(lines))
