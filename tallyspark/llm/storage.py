"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import checkpoint_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(posixpath.join(data_dir, "documents.parquet"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder of this session's shared storage, for files of a job."""
    folder = posixpath.join(checkpoint_dir(spark), "corpus", f"{name}-{uuid.uuid4().hex}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder, and read back.

    Later steps then read the same rows, in the same files, however often
    they run, and a lost executor costs no recomputation of ``df``.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_dir(spark), "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
