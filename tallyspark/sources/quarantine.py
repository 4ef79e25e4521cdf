"""Good/bad routing shared by the line parsers.

A parser produces its typed columns plus ``reason`` (null for a good line).
``on_error='quarantine'`` keeps good rows and leaves bad ones to
:func:`bad_lines`; ``on_error='fail'`` stops the job at the first bad line
it meets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ON_ERROR = ("quarantine", "fail")


def good_rows(parsed: DataFrame, columns: list[str], on_error: str = "quarantine",
              raw_column: str = "value") -> DataFrame:
    """Typed good rows; with ``on_error='fail'`` a bad line raises."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if on_error == "fail":
        stop = F.when(F.col("reason").isNotNull(),
                      F.raise_error(F.concat(F.lit("bad line ("), F.col("reason"),
                                             F.lit("): "), F.col(raw_column))))
        return parsed.filter(stop.isNull()).select(*columns)
    return parsed.filter(F.col("reason").isNull()).select(*columns)


def bad_lines(parsed: DataFrame, raw_column: str = "value") -> DataFrame:
    """Bad lines with their raw text and the reason they were rejected."""
    return (parsed.filter(F.col("reason").isNotNull())
            .select(F.col(raw_column).alias("raw"), "reason"))
