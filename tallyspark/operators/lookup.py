"""Attaching dimension attributes (titles, names) to small and large results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_to_bounded(rows: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left-join ``dim`` onto ``rows``, where ``rows`` has a bounded size
    (a top-k result or a single row).

    The keys of ``rows`` are broadcast to filter ``dim`` where it is
    scanned, so the large dimension is never shuffled; the join of the two
    small results that follows is cheap.
    """
    keys = F.broadcast(rows.select(key).distinct())
    wanted = dim.join(keys, key, "left_semi")
    return rows.join(wanted, key, "left")
