"""Hero co-appearance graph and hero names.

Graph lines are ``hero n1 n2 ...``: tokens are maximal runs of non-space
characters, so trailing or repeated spaces add nothing.  A hero may have
several lines; repeated neighbours and self-loops are kept as listed.  Name
lines are ``id "NAME"``; the first kept line of an id wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.parse import INTEGER_TEXT

# Integer id, white space, then a double-quoted name.
NAME_LINE = r'^(-?[0-9]+)\s+"(.*)"$'


def parse_graph_lines(lines: DataFrame) -> DataFrame:
    """``line_no, value, hero_id, neighbors, reason`` for every graph line."""
    tokens = F.regexp_extract_all(F.col("value"), F.lit(r"\S+"), 0)
    parsed = lines.select("line_no", "value", tokens.alias("tokens"))
    as_long = F.transform("tokens", lambda t: F.when(t.rlike(INTEGER_TEXT),
                                                     t.try_cast("bigint")))
    parsed = parsed.withColumn("ids", as_long)
    reason = (F.when(F.size("tokens") == 0, F.lit("empty_line"))
              .when(F.exists("ids", lambda x: x.isNull()), F.lit("non_integer_token")))
    return parsed.select(
        "line_no", "value",
        F.get(F.col("ids"), 0).alias("hero_id"),
        F.slice(F.col("ids"), 2, F.greatest(F.size("ids") - 1, F.lit(0)))
        .alias("neighbors"),
        reason.alias("reason"))


def graph_lines(lines: DataFrame) -> DataFrame:
    """Kept graph lines ``(line_no, hero_id, neighbors)``, one per line."""
    return (parse_graph_lines(lines).filter(F.col("reason").isNull())
            .select("line_no", "hero_id", "neighbors"))


def quarantined_graph_lines(lines: DataFrame) -> DataFrame:
    """Graph lines holding a non-integer token (or no token at all)."""
    return (parse_graph_lines(lines).filter(F.col("reason").isNotNull())
            .select("line_no", F.col("value").alias("raw"), "reason"))


def edges_of(graph: DataFrame) -> DataFrame:
    """Directed edge table ``(src, dst)``: one row per neighbour occurrence,
    repeats and self-loops kept."""
    return graph.select(F.col("hero_id").alias("src"),
                        F.explode("neighbors").alias("dst"))


def graph_heroes(graph: DataFrame) -> DataFrame:
    """Every hero heading a line or listed as a neighbour, once (one pass
    over the lines)."""
    ids = F.concat(F.array(F.col("hero_id")), F.col("neighbors"))
    return graph.select(F.explode(ids).alias("hero_id")).distinct()


def parse_name_lines(lines: DataFrame) -> DataFrame:
    """``line_no, value, hero_id, name, reason`` for every name line.  A name
    of white space only is the empty name; nothing between the quotes is no
    name at all."""
    matched = F.col("value").rlike(NAME_LINE)
    hero_id = F.regexp_extract("value", NAME_LINE, 1).try_cast("bigint")
    quoted = F.regexp_extract("value", NAME_LINE, 2)
    name = F.regexp_replace(quoted, r"\s+\z", "")
    parsed = lines.select("line_no", "value",
                          F.when(matched, hero_id).alias("hero_id"),
                          F.when(matched, name).alias("name"))
    reason = (F.when(~F.col("value").rlike(NAME_LINE), F.lit("not_id_and_quoted_name"))
              .when(F.col("hero_id").isNull(), F.lit("bad_id"))
              .when(quoted == "", F.lit("nothing_quoted")))
    return parsed.withColumn("reason", reason)


def hero_names(lines: DataFrame) -> DataFrame:
    """One ``(hero_id, name)`` per id; the kept line with the lowest
    ``line_no`` wins.  ``min_by`` merges partially before the shuffle."""
    kept = parse_name_lines(lines).filter(F.col("reason").isNull())
    return (kept.groupBy("hero_id")
            .agg(F.min_by("name", "line_no").alias("name")))
