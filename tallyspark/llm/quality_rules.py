"""Line-first text cleaning with DataFrame functions only.

Every line is judged by punctuation, navigation and boilerplate rules, lines
that fail are removed, and a document is rejected when it loses too much of
its text (or is too short, or repeats itself too much, to begin with).

Defined results: a null text counts as empty; an empty text has no words and
is rejected; repeated rows are judged alike; input columns of the same names
as the measures are replaced by them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
ENDINGS = ".!?:;,…。！？)]\"'”»"

# Phrases of page furniture and legal boilerplate that mark a line.
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use",
               "terms of service", "enable javascript", "click here", "subscribe to our",
               "sign up for", "log in to", "lorem ipsum", "skip to content")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    return F.filter(F.split(text, SPACES), lambda w: w != F.lit(""))


def _covered_words(hashes: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once."""
    def positions(ordered):
        def repeated(e, i):
            before = F.when(i > 0, F.get(ordered, i - 1)["h"] == e["h"]).otherwise(False)
            after = F.coalesce(F.get(ordered, i + 1)["h"] == e["h"], F.lit(False))
            return before | after
        return F.sort_array(F.transform(F.filter(ordered, repeated), lambda e: e["i"]))

    ordered = F.sort_array(F.transform(
        hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW_WORDS).alias("last"))
    return F.aggregate(
        _let(ordered, positions), start,
        lambda a, p: F.struct((a["total"] + F.least(F.lit(WINDOW_WORDS), p - a["last"])).alias("total"),
                              p.alias("last")),
        lambda a: a["total"])


def _window_hashes(words: Column) -> Column:
    """One hash for each window of 8 words, combined from halves."""
    def paired(hashes, step):
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    eights = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda ones: _let(
        paired(ones, 1), lambda twos: _let(paired(twos, 2), lambda fours: paired(fours, 4))))
    return F.slice(eights, 1, F.size(words) - (WINDOW_WORDS - 1))


def repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text."""
    counted = _let(_window_hashes(words),
                   lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered_words(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW_WORDS, counted).otherwise(0)


def line_passes(line: Column) -> Column:
    """Whether a line is running text rather than junk or page furniture.

    It must have few symbols, not be shouted, not be a short boilerplate
    phrase, and end in punctuation unless it has several words.
    """
    chars = F.length(line)
    navigation = F.length(F.regexp_replace(line, f"[^{SYMBOLS}]+", "")) * 25 > chars
    shouted = (chars >= 20) & (F.length(F.regexp_replace(line, "[^A-Z]+", "")) * 2 > chars)
    ends_well = F.instr(F.lit(ENDINGS), F.right(F.rtrim(line), F.lit(1))) > 0
    boilerplate = (chars < 200) & F.lower(line).rlike("|".join(BOILERPLATE))
    return ~navigation & ~shouted & (ends_well | (chars >= 20)) & ~boilerplate


def clean_lines(text: Column) -> Column:
    """The text without the lines that fail; blank lines stay."""
    kept = F.filter(F.split(text, "\n"), lambda line: (F.length(line) == 0) | line_passes(line))
    return F.array_join(kept, "\n")


def apply_quality_rules(docs: DataFrame, text_col: str = "text", min_words: int = 20,
                        max_repeated_percent: int = 30, max_lost_percent: int = 50) -> DataFrame:
    """Add the measures, ``clean_text`` and the verdict ``kept`` to each row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    measures = _let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    duplicate_lines = _let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                           lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    measured = (
        docs.withColumns({
            "_measures": measures,
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
            "n_dup_lines": duplicate_lines.cast("long"),
            "clean_text": clean_lines(text)})
        .withColumns({name: F.col("_measures")[name]
                      for name in ("n_words", "word_chars", "n_repeat_words")})
        .drop("_measures"))
    too_short = F.col("n_words") < min_words
    repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    lost = F.length(text) - F.length("clean_text")
    return (measured.withColumn("base_failed", too_short | repetitive)
            .withColumn("kept", ~F.col("base_failed") & (100 * lost <= max_lost_percent * F.length(text))))


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected documents and without failed lines."""
    judged = apply_quality_rules(docs.select(F.struct("*").alias("_row"), F.col("text")))
    return judged.filter("kept").select(
        *[(F.col("clean_text") if c == "text" else F.col("_row")[c]).alias(c) for c in docs.columns])


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(posixpath.join(data_dir, "documents.parquet"))
    return apply_quality_rules(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
