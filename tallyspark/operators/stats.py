"""Keyed statistics.

All of them are hash aggregates: Spark merges partial results inside each
map task before the shuffle, so a hot key costs one row per task on the
wire, not one row per input line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per distinct key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def truncated_mean(value: str) -> Column:
    """Integer mean truncated toward zero: ``sum(value) div count(value)``."""
    return F.expr(f"sum({value}) div count({value})")


def truncated_mean_by(df: DataFrame, key: str, value: str,
                      name: str = "avg") -> DataFrame:
    """Per-key integer mean, truncated toward zero (not rounded)."""
    return df.groupBy(key).agg(truncated_mean(value).alias(name))
