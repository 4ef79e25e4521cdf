"""Streaming running totals per customer over purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.purchases import parse_purchases
from tallyspark.streaming.ratings import _locations, file_stream, table_source
from tallyspark.streaming.sinks import VersionedTable

TOTALS_SCHEMA = "customer_id bigint, total decimal(18,2), n bigint"


def start_purchase_totals(spark: SparkSession, source: tuple[str, str], sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Parse streamed purchase lines; per batch, quarantine bad lines and
    add the batch's per-customer sums into the totals table.

    The totals table is versioned by batch id, so a replayed batch is
    skipped instead of counted twice.  Quarantined lines of a batch go to a
    fresh folder recorded with the batch's commit, so only committed
    attempts are ever read (see :func:`quarantined_purchase_lines`).
    """
    lines = file_stream(spark, source, "value string", max_files_per_trigger)
    parsed = parse_purchases(lines)
    table = VersionedTable(spark, f"{sink}/totals", TOTALS_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        head = table.latest()
        if head is not None and head[0] >= batch_id:
            return
        batch = batch.persist()
        try:
            bad_folder = table.new_folder("quarantine")
            (batch.filter(F.col("reason").isNotNull())
             .select(F.col("value").alias("raw"), "reason")
             .write.mode("errorifexists").parquet(bad_folder))
            sums = (batch.filter(F.col("reason").isNull()).groupBy("customer_id")
                    .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n")))
            merged = (table.read_or_empty().unionByName(sums.select(
                "customer_id", F.col("total").cast("decimal(18,2)"), "n"))
                .groupBy("customer_id")
                .agg(F.sum("total").cast("decimal(18,2)").alias("total"),
                     F.sum("n").cast("bigint").alias("n")))
            table.commit(merged, batch_id, extra=bad_folder)
        finally:
            batch.unpersist()

    writer = (parsed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def quarantined_purchase_lines(spark: SparkSession, sink: str) -> DataFrame:
    """Bad purchase lines of every committed batch of the totals stream."""
    folders = VersionedTable(spark, f"{sink}/totals", TOTALS_SCHEMA).committed_extras()
    if not folders:
        return spark.createDataFrame([], "raw string, reason string")
    return spark.read.schema("raw string, reason string").parquet(*folders)


def stream_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running exact total and line count per customer, kept by a stream."""
    source = table_source(data_dir, "purchase_lines")
    sink, chk = _locations(spark, "purchase_totals", source)
    start_purchase_totals(spark, source, sink, chk).awaitTermination()
    return VersionedTable(spark, f"{sink}/totals", TOTALS_SCHEMA).read_or_empty()


# DuckDB statement of the final totals table, used by tests as an
# independent check.
STREAM_PURCHASE_TOTALS_SQL = r"""
WITH purchases AS (
  SELECT CAST(f[1] AS BIGINT) AS customer_id, CAST(f[3] AS DECIMAL(18,2)) AS amount
  FROM (SELECT string_split(value, ',') AS f FROM purchase_lines)
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '-?[0-9]+')
    AND regexp_full_match(f[2], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?'))
SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS n
FROM purchases GROUP BY customer_id
"""
