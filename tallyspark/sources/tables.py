"""Declared schemas of the raw tables and a reader that applies them.

Every table is read with its declared schema (never inferred), so a scan
reads only the columns a job selects and pushes filters into Parquet.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "movie_ratings": "line_no bigint, user_id bigint, movie_id bigint, "
                     "rating int, rated_at timestamp",
    "movie_lines": "line_no bigint, raw binary",
    "viewer_profiles": "user_id bigint, age int, gender string, "
                       "occupation string, zip_code string",
    "friend_lines": "value string",
    "weather_lines": "value string",
    "purchase_lines": "value string",
    "purchase_file_lines": "line_no bigint, value string",
    "book_lines": "line_no bigint, value string",
    "hero_graph_lines": "line_no bigint, value string",
    "hero_name_lines": "line_no bigint, value string",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
