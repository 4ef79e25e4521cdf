"""Book jobs: word tokens, word counts, top words, inverted index, and
approximate distinct words.

Tokenising is a narrow projection inside the scan stage.  Word frequencies
are Zipf-like, so a few words are very hot; counts merge partially per map
task, and per-word line lists are bounded before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import legacy_split_tokens
from tallyspark.operators.ranking import top_k, top_k_per_group
from tallyspark.operators.stats import count_by
from tallyspark.session import checkpoint_dir
from tallyspark.sources.book import book_words as words_of_lines
from tallyspark.sources.tables import read_table


def book_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word token with its line number and 1-based position."""
    return words_of_lines(read_table(spark, data_dir, "book_lines"))


def word_counts_of(words: DataFrame) -> DataFrame:
    """Occurrences per distinct word."""
    return count_by(words.select("word"), "word")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-case ASCII word, ascending by count."""
    return word_counts_of(book_words(spark, data_dir)).orderBy("n", "word")


def word_count_legacy_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count that splits lines at separators, empty tokens included."""
    lines = read_table(spark, data_dir, "book_lines")
    tokens = lines.select(F.explode(legacy_split_tokens(F.col("value"))).alias("word"))
    return count_by(tokens, "word").orderBy("n", "word")


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words, ties by word."""
    counts = word_counts_of(book_words(spark, data_dir))
    return (top_k(counts, k, [F.desc("n"), F.asc("word")])
            .select("rank", "word", "n").orderBy("rank"))


def section_keywords(spark: SparkSession, data_dir: str, k: int = 10, section_lines: int = 100) -> DataFrame:
    """The k words of each section that are frequent there and rare in other
    sections, by count times the logarithm of the inverse section share."""
    checkpoint_dir(spark)
    section = F.floor(F.col("line_no") / section_lines)
    counts = (book_words(spark, data_dir).groupBy(section.alias("section"), "word")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    total = counts.agg(F.count_distinct("section")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("sections"))
    scored = counts.join(spread, "word").withColumn(
        "score", F.round(F.col("n") * F.ln(F.lit(total) / F.col("sections")), 6)).filter("score > 0")
    return top_k_per_group(scored, ["section"], k, [F.desc("score"), F.asc("word")]).select(
        "section", "rank", "word", "n", "sections", "score")


def word_index(spark: SparkSession, data_dir: str, first: int = 5) -> DataFrame:
    """Inverted index: per word the number of lines holding it, its
    occurrences, its first line and up to ``first`` smallest lines.

    Tokens reduce to distinct (word, line) pairs first; the per-word line
    list keeps ``row_number() <= first``, which Spark limits inside each
    map task before the shuffle, so a hot word ships at most ``first`` rows
    per task.
    """
    pairs = (book_words(spark, data_dir).groupBy("word", "line_no")
             .agg(F.count(F.lit(1)).alias("c")))
    stats = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("lines"),
                                      F.sum("c").alias("n"),
                                      F.min("line_no").alias("first_line"))
    rn = F.row_number().over(Window.partitionBy("word").orderBy("line_no"))
    smallest = (pairs.select("word", "line_no").withColumn("rn", rn)
                .filter(F.col("rn") <= first)
                .groupBy("word").agg(F.array_sort(F.collect_list("line_no"))
                                     .alias("first_lines")))
    return stats.join(smallest, "word").select("word", "lines", "n", "first_line",
                                               "first_lines")


def distinct_words_approx(spark: SparkSession, data_dir: str, section_lines: int = 1000,
                          lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct words per section of ``section_lines`` lines and
    for the whole book (section null).

    One mergeable HLL sketch per section; the whole-book figure is the union
    of the section sketches, so the text is read once.
    """
    words = book_words(spark, data_dir).withColumn(
        "section", F.floor(F.col("line_no") / section_lines).cast("bigint"))
    sketches = (words.groupBy("section")
                .agg(F.hll_sketch_agg("word", lg_config_k).alias("sk"))).checkpoint()
    per_section = sketches.select("section", F.hll_sketch_estimate("sk").alias("distinct_est"))
    whole = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("distinct_est")) \
        .select(F.lit(None).cast("bigint").alias("section"), "distinct_est")
    return per_section.unionByName(whole)


# DuckDB statements of the jobs above, used by tests as independent checks.
BOOK_WORDS_CTE = r"""toks AS (
  SELECT line_no, unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS tok FROM book_lines),
words AS (SELECT line_no, lower(tok) AS word FROM toks)"""

BOOK_WORDS_SQL = r"""
SELECT line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, lower(unnest(t)) AS word
FROM (SELECT line_no, regexp_extract_all(value, '[A-Za-z0-9_]+') AS t FROM book_lines)
"""
WORD_COUNT_SQL = f"WITH {BOOK_WORDS_CTE} SELECT word, count(*) AS n FROM words GROUP BY word"
TOP_WORDS_SQL = f"""WITH {BOOK_WORDS_CTE},
c AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 20"""
WORD_INDEX_SQL = f"""WITH {BOOK_WORDS_CTE},
p AS (SELECT word, line_no, count(*) AS c FROM words GROUP BY word, line_no),
r AS (SELECT word, line_no, row_number() OVER (PARTITION BY word ORDER BY line_no) AS rn
      FROM p)
SELECT p.word, count(*) AS lines, sum(c) AS n, min(p.line_no) AS first_line,
       (SELECT list(line_no ORDER BY line_no) FROM r WHERE r.word = p.word AND rn <= 5)
         AS first_lines
FROM p GROUP BY p.word"""
WORD_COUNT_LEGACY_SPLIT_SQL = r"""
WITH t AS (
  SELECT CASE WHEN regexp_full_match(value, '[^A-Za-z0-9_]+') THEN []
              ELSE regexp_split_to_array(regexp_replace(value, '[^A-Za-z0-9_]+$', ''),
                                         '[^A-Za-z0-9_]+') END AS toks
  FROM book_lines)
SELECT lower(tok) AS word, count(*) AS n FROM (SELECT unnest(toks) AS tok FROM t) GROUP BY 1
"""

SECTION_KEYWORDS_SQL = f"""WITH {BOOK_WORDS_CTE},
c AS (SELECT line_no // 100 AS section, word, count(*) AS n FROM words GROUP BY ALL),
w AS (SELECT word, count(*) AS sections FROM c GROUP BY word),
s AS (SELECT section, word, n, sections,
             round(n * ln((SELECT count(DISTINCT section) FROM c) / sections), 6) AS score FROM c JOIN w USING (word))
SELECT section, CAST(row_number() OVER (PARTITION BY section ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, n, sections, score
FROM s WHERE score > 0 QUALIFY row_number() OVER (PARTITION BY section ORDER BY score DESC, word) <= 10"""
