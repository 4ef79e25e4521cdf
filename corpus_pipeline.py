"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``;
``run`` writes every step's result as Parquet in the shared folder and reads
it again as the next step's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.exact_dedup import drop_duplicates
from tallyspark.llm.mixing import with_slots
from tallyspark.llm.near_dedup import drop_near_duplicates
from tallyspark.llm.packing import pack_in_order
from tallyspark.llm.quality_rules import keep_clean_documents
from tallyspark.llm.storage import documents, stored
from tallyspark.llm.tokens import read_tokenizer


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return keep_clean_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_duplicates(docs)


def near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, sorted so that sources interleave by target weight,
    with their slots in that order."""
    return with_slots(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in full training sequences, which follow
    the mixed order."""
    return pack_in_order(docs, read_tokenizer(), "slot")


STAGES = [("quality", quality), ("exact", exact), ("near", near), ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
