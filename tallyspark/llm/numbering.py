"""Numbering the rows of each group without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARE_ROWS = 50_000


def numbered(df: DataFrame, group: str, key: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` 0, 1, ... in a hashed order of ``key``.

    ``df`` must give the same rows whenever it is read.  Rows are dealt to
    shares of about SHARE_ROWS rows; a share's numbers begin after those of
    the shares before it.
    """
    shares = 1 + df.count() // SHARE_ROWS
    dealt = df.withColumn("_mixed", F.xxhash64(*key)).withColumn("_share", F.pmod("_mixed", F.lit(shares)))
    before = Window.partitionBy(group).orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    bases = (dealt.groupBy(group, "_share").agg(F.count(F.lit(1)).alias("_rows"))
             .select(group, "_share", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base")))
    within = Window.partitionBy(group, "_share").orderBy("_mixed", *key)
    return (dealt.join(bases, [group, "_share"])
            .withColumn(name, F.col("_base") + F.row_number().over(within) - 1)
            .drop("_mixed", "_share", "_base"))
