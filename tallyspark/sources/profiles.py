"""Viewer profiles normalised for joining to ratings.

Gender becomes ``M``/``F`` (case and surrounding white space ignored) or null,
occupation is trimmed and lower-cased, the zip code stays text, and the
age band is the decade of age as ``'20-29'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import ascii_lower, stripped


def age_band(age: Column) -> Column:
    """Decade of an age as text, ``'0-9'``, ``'10-19'``, ...; null for null."""
    low = F.floor(age / 10) * 10
    return F.when(age.isNotNull(),
                  F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))


def normalised_profiles(profiles: DataFrame) -> DataFrame:
    """``user_id, age, gender, occupation, zip_code, age_band``."""
    g = F.upper(stripped(F.col("gender")))
    return profiles.select(
        "user_id", "age",
        F.when(g.isin("M", "F"), g).alias("gender"),
        ascii_lower(stripped(F.col("occupation"))).alias("occupation"),
        "zip_code",
        age_band(F.col("age")).alias("age_band"))
