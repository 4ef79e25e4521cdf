"""Purchase jobs: landing, spend per customer, ranks, items, quantiles.

Money is summed as exact decimals.  Customer activity is heavy-tailed; the
per-customer sums merge partially in each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.runs import add_run
from tallyspark.operators.ranking import top_k, top_k_per_group
from tallyspark.operators.scan import Scan, ordered_scan
from tallyspark.operators.similarity import both_sides, co_rating_pairs
from tallyspark.plans.landing import land
from tallyspark.session import checkpoint_dir, output_dir
from tallyspark.sources import purchases as src
from tallyspark.sources.tables import read_table

MONEY = "decimal(18,2)"


def purchases_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good purchases ``(customer_id, item_id, amount)``."""
    return src.purchases(read_table(spark, data_dir, "purchase_lines"))


def ingest_purchases(spark: SparkSession, data_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Parse purchase lines into customer, item and exact amount; land them
    with bad lines quarantined with their raw text."""
    lines = read_table(spark, data_dir, "purchase_lines")
    return land(spark, src.purchases(lines), src.bad_purchase_lines(lines),
                out_dir or output_dir(spark, "purchases", source=data_dir),
                "customer_id bigint, item_id bigint, amount decimal(18,2)")


def totals_of(purchases: DataFrame) -> DataFrame:
    """Exact spend per customer (refunds subtract)."""
    return (purchases.groupBy("customer_id")
            .agg(F.sum("amount").cast(MONEY).alias("total")))


def total_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend per customer, ascending by total then customer."""
    return totals_of(purchases_of(spark, data_dir)).orderBy("total", "customer_id")


def customer_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by total spend (ties share a rank), with their share
    of all spending and the cumulative share down to their rank.

    Totals are first reduced to one row per distinct value; the running
    counts and sums over those values in descending order come from an
    ordered scan (no single-task window), then join back by value.
    """
    totals = totals_of(purchases_of(spark, data_dir)).checkpoint()
    cents = (F.col("total") * 100).cast("bigint")
    by_value = (totals.groupBy("total")
                .agg(F.count(F.lit(1)).alias("c"), F.sum(cents).alias("s"))
                .withColumn("neg", -F.col("total")))
    scanned = ordered_scan(by_value, ["neg"], [Scan("above", "c", "sum", inclusive=False),
                                               Scan("upto", "s", "sum", inclusive=True)])
    grand = float(by_value.agg(F.sum("s")).first()[0] or 0)
    ranks = scanned.select("total", (F.col("above") + 1).alias("rank"),
                           (F.col("upto") / F.lit(grand)).alias("cumulative_share"))
    return (totals.join(ranks, "total")
            .select("customer_id", "total", "rank",
                    ((F.col("total") * 100).cast("double") / F.lit(grand)).alias("share"),
                    "cumulative_share"))


def top_purchase_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k items with the most revenue, with refunds and distinct buyers."""
    items = (purchases_of(spark, data_dir).groupBy("item_id").agg(
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.countDistinct("customer_id").alias("buyers")))
    return (top_k(items, k, [F.desc("revenue"), F.asc("item_id")])
            .select("rank", "item_id", "revenue", "refunds", "buyers").orderBy("rank"))


def spend_quantiles_approx(spark: SparkSession, data_dir: str,
                           qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-customer total spend (rank error
    1/accuracy), from one mergeable summary per task."""
    totals = totals_of(purchases_of(spark, data_dir))
    est = totals.agg(F.percentile_approx("total", list(qs), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value_est")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value_est").cast(MONEY))


def with_line_before(lines: DataFrame, span: int = 100_000) -> DataFrame:
    """Add ``before``, the value of the line that precedes each line.

    Lines are taken in spans of ``span`` line numbers, one window each; the
    first line of a span follows the last line of the span before it, which
    comes from a table with one row per span.
    """
    spans = lines.withColumn("span", F.floor(F.col("line_no") / span))
    lasts = spans.groupBy("span").agg(F.max_by(F.struct("value"), "line_no").alias("last"))
    lasts = lasts.select("span", F.lag("last").over(Window.orderBy("span"))["value"].alias("carried"))
    order = Window.partitionBy("span").orderBy("line_no")
    return (spans.join(lasts, "span")
            .withColumn("before", F.when(F.row_number().over(order) == 1, F.col("carried"))
                        .otherwise(F.lag("value").over(order)))
            .drop("span", "carried"))


def purchase_repeat_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per customer, the good lines that repeat the line just before them:
    number, share and amount.  The repeated lines themselves are written to
    ``out_dir`` with their line numbers."""
    marked = with_line_before(read_table(spark, data_dir, "purchase_file_lines"))
    good = src.parse_purchases(marked).filter(F.col("reason").isNull()).withColumn(
        "repeated", F.coalesce(F.col("value") == F.col("before"), F.lit(False)))
    add_run(good.filter("repeated").select("line_no", "value"),
            out_dir or output_dir(spark, "purchase-repeats", source=data_dir))
    repeats = F.count_if("repeated")
    amount = F.coalesce(F.sum(F.when(F.col("repeated"), F.col("amount"))), F.lit(0)).cast(MONEY)
    return good.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), repeats.alias("repeats"),
        (repeats / F.count(F.lit(1))).alias("repeat_share"), amount.alias("repeated_amount"))


def also_bought_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k items most often bought by the customers of each item.

    Pairs are counted, and each item's best picked, in the task that forms
    them, so pairs are never shuffled and a customer with very many items is
    spread over many tasks.
    """
    checkpoint_dir(spark)
    buys = (purchases_of(spark, data_dir).filter("amount > 0").select("customer_id", "item_id", F.lit(1).alias("one"))
            .distinct().checkpoint())
    customers = buys.agg(F.count_distinct("customer_id")).first()[0]
    buyers = buys.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
    together = (co_rating_pairs(buys, "customer_id", "item_id", "one", "item_id").groupBy("cell", "item_a", "item_b")
                .agg(F.count(F.lit(1)).alias("buyers_both")).drop("cell"))
    best = top_k_per_group(both_sides(together, "item_a", "item_b"), ["item"], k,
                           [F.desc("buyers_both"), F.asc("neighbor")])
    share = F.col("buyers_both") / F.col("buyers")
    return (best.join(buyers.withColumnRenamed("item_id", "item"), "item")
            .join(buyers.toDF("neighbor", "other_buyers"), "neighbor")
            .select(F.col("item").alias("item_id"), "rank", F.col("neighbor").alias("other_id"), "buyers_both",
                    share.alias("share"), (share / (F.col("other_buyers") / F.lit(customers))).alias("lift")))


# DuckDB statements of the jobs above, used by tests as independent checks.
PURCHASES_CTE = r"""purchases AS (
  SELECT CAST(f[1] AS BIGINT) AS customer_id, CAST(f[2] AS BIGINT) AS item_id,
         CAST(f[3] AS DECIMAL(18,2)) AS amount
  FROM (SELECT string_split(value, ',') AS f FROM purchase_lines)
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '-?[0-9]+')
    AND regexp_full_match(f[2], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?'))"""

INGEST_PURCHASES_SQL = f"WITH {PURCHASES_CTE} SELECT * FROM purchases"
TOTAL_BY_CUSTOMER_SQL = f"""WITH {PURCHASES_CTE}
SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM purchases
GROUP BY customer_id"""
CUSTOMER_SPEND_RANK_SQL = f"""WITH {PURCHASES_CTE},
t AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM purchases
      GROUP BY customer_id),
g AS (SELECT sum(total) AS grand FROM t),
r AS (SELECT customer_id, total, rank() OVER (ORDER BY total DESC) AS rank FROM t)
SELECT customer_id, total, rank, CAST(total AS DOUBLE) / CAST(g.grand AS DOUBLE) AS share,
       CAST((SELECT sum(total) FROM t t2 WHERE t2.total >= r.total) AS DOUBLE)
         / CAST(g.grand AS DOUBLE) AS cumulative_share
FROM r, g"""
TOP_PURCHASE_ITEMS_SQL = f"""WITH {PURCHASES_CTE},
i AS (SELECT item_id, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
             count(*) FILTER (WHERE amount < 0) AS refunds,
             count(DISTINCT customer_id) AS buyers
      FROM purchases GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, item_id) AS INTEGER) AS rank,
       item_id, revenue, refunds, buyers
FROM i ORDER BY revenue DESC, item_id LIMIT 10"""

ALSO_BOUGHT_ITEMS_SQL = f"""WITH {PURCHASES_CTE},
b AS (SELECT DISTINCT customer_id, item_id FROM purchases WHERE amount > 0),
i AS (SELECT item_id, count(*) AS buyers FROM b GROUP BY item_id),
p AS (SELECT x.item_id, y.item_id AS other_id, count(*) AS buyers_both
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.item_id <> y.item_id GROUP BY ALL)
SELECT p.item_id, CAST(row_number() OVER (PARTITION BY p.item_id ORDER BY buyers_both DESC, other_id) AS INTEGER) AS rank,
       other_id, buyers_both, buyers_both / i.buyers AS share,
       (buyers_both / i.buyers) / (o.buyers / (SELECT count(DISTINCT customer_id) FROM b)) AS lift
FROM p JOIN i ON i.item_id = p.item_id JOIN i o ON o.item_id = p.other_id
QUALIFY row_number() OVER (PARTITION BY p.item_id ORDER BY buyers_both DESC, other_id) <= 10"""

PURCHASE_REPEAT_LINES_SQL = r"""
WITH l AS (SELECT value, lag(value) OVER (ORDER BY line_no) AS before, string_split(value, ',') AS f FROM purchase_file_lines),
g AS (SELECT CAST(f[1] AS BIGINT) AS customer_id, CAST(f[3] AS DECIMAL(18,2)) AS amount,
             coalesce(value = before, false) AS repeated
      FROM l WHERE len(f) >= 3 AND regexp_full_match(f[1], '-?[0-9]+')
        AND regexp_full_match(f[2], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?'))
SELECT customer_id, count(*) AS lines, count(*) FILTER (WHERE repeated) AS repeats,
       count(*) FILTER (WHERE repeated) / count(*) AS repeat_share,
       CAST(coalesce(sum(amount) FILTER (WHERE repeated), 0) AS DECIMAL(18,2)) AS repeated_amount
FROM g GROUP BY customer_id"""
