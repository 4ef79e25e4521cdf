"""Purchases: ``customer_id,item_id,amount`` lines to exact decimal rows.

Amounts are exact decimals with two places (``12.5`` is 12.50); negative
amounts are refunds and are valid.  Every good line gives a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.parse import field, fields, parse_decimal, parse_long
from tallyspark.sources.quarantine import bad_lines, good_rows

PURCHASE_COLUMNS = ["customer_id", "item_id", "amount"]


def parse_purchases(lines: DataFrame) -> DataFrame:
    """``lines`` with typed columns and ``reason`` for each purchase line."""
    parts = fields(F.col("value"), ",")
    parsed = lines.select(
        "*",
        parse_long(field(parts, 0)).alias("customer_id"),
        parse_long(field(parts, 1)).alias("item_id"),
        parse_decimal(field(parts, 2)).alias("amount"),
        F.size(parts).alias("n_fields"))
    reason = (F.when(F.col("n_fields") < 3, F.lit("fewer_than_three_fields"))
              .when(F.col("customer_id").isNull(), F.lit("bad_customer_id"))
              .when(F.col("item_id").isNull(), F.lit("bad_item_id"))
              .when(F.col("amount").isNull(), F.lit("bad_amount")))
    return parsed.withColumn("reason", reason)


def purchases(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Good purchases ``(customer_id, item_id, amount)``."""
    return good_rows(parse_purchases(lines), PURCHASE_COLUMNS, on_error)


def bad_purchase_lines(lines: DataFrame) -> DataFrame:
    """Unusable purchase lines with their raw text and reason."""
    return bad_lines(parse_purchases(lines))
