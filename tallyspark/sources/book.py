"""Book text: word tokens with their line and position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import word_tokens


def book_words(lines: DataFrame) -> DataFrame:
    """One row per ASCII word token: ``line_no, position (1-based), word``.

    Each line is tokenised on its own inside the scan stage, so very long
    lines cost no shuffle; empty and punctuation-only lines give no rows.
    """
    return (lines.select("line_no",
                         F.posexplode(word_tokens(F.col("value"))).alias("pos", "word"))
            .select("line_no", (F.col("pos") + 1).cast("int").alias("position"),
                    "word"))
