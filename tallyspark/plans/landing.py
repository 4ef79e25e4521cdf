"""Landing parsed tables: good rows and quarantined lines side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.runs import add_run


def land(spark: SparkSession, good: DataFrame, bad: DataFrame, out_dir: str,
         schema: str) -> DataFrame:
    """Land good rows under ``out_dir/good`` and bad lines under
    ``out_dir/quarantine``, each as the newest run of its table; return the
    landed good rows read back with ``schema``."""
    landed = add_run(good, f"{out_dir}/good")
    add_run(bad, f"{out_dir}/quarantine")
    return spark.read.schema(schema).parquet(landed)
