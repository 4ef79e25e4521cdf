"""Scoring documents for quality with an additive model.

Every text becomes a few measures of its characters, words and lines.  The
model is fitted on at most ``max_rows`` labelled documents, those with the
smallest hashed ids, and scores all documents inside Spark tasks.

Defined results: null and empty texts get a score as any other; a document
without an id has no label; contradicting labels of one id count by majority;
without labels every score is one half.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.additive_model import fit
from tallyspark.llm.shingles import bytes_of, chunks, lower_cased, own_buffers, word_hashes
from tallyspark.llm.storage import documents, stored

MAX_ROWS = 20_000
# Character sets whose share of a text's bytes is a feature.
CHARACTERS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "symbols": b"#*$%&<>@^~_=+\\/{}[]", "bars": b"|", "calls": b"!?",
              "digits": b"0123456789", "stops": b".,;:", "lines": b"\n", "blanks": b" \t"}
MEMBERS = [np.isin(np.arange(256), list(chars)) for chars in CHARACTERS.values()] + [np.arange(256) >= 128]
N_FEATURES = len(MEMBERS) + 6


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of N_FEATURES measures for each text."""
    out = []
    for original, lowered in zip(chunks(own_buffers(texts)), chunks(lower_cased(texts))):
        data, bounds = bytes_of(original)
        sizes = np.diff(bounds)
        columns = []
        for member in MEMBERS:
            seen = np.concatenate([[0], np.cumsum(member[data])])
            columns.append(np.diff(seen[bounds]) / np.maximum(sizes, 1))
        words, counts = word_hashes(lowered)
        ends = np.cumsum(counts)
        rest = np.zeros((len(sizes), 4))
        for i, (start, end) in enumerate(zip(ends - counts, ends)):
            if end > start:
                own = words[start:end]
                _, many = np.unique(own, return_counts=True)
                repeated = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0
                rest[i] = len(many) / len(own), many.max() / len(own), repeated, sizes[i] / len(own)
        out.append(np.column_stack([*columns, np.log1p(sizes), np.log1p(counts), rest]))
    return np.concatenate(out) if out else np.zeros((0, N_FEATURES))


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``, by the ``labels`` (doc_id,
    quality)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1_000):
                batch = whole.slice(at, 1_000)
                features = text_features(batch.column("text")).astype("<f4")
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                                  "features": pa.array([row.tobytes() for row in features], pa.binary())})

    features = stored(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        measure, "doc_id bigint, features binary"), "features")
    known = (labels.filter("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
             .select("doc_id", (F.col("quality") >= 0.5).cast("int").alias("quality")))
    sample = (features.dropDuplicates(["doc_id"]).join(known, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).collect())
    x = np.frombuffer(b"".join(row["features"] for row in sample), "<f4").reshape(-1, N_FEATURES).astype(float)
    model = fit(x, np.array([row["quality"] for row in sample], dtype=float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("features").to_pylist()), "<f4").reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(model.score(x.astype(float)))})

    return features.mapInArrow(score, "doc_id bigint, score double")


def is_held_out(doc_id: str) -> Column:
    """A third of all documents, by their ids, whose labels are never used."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    labels = spark.read.parquet(posixpath.join(data_dir, "labels.parquet")).filter(~is_held_out("doc_id"))
    return score_quality(documents(spark, data_dir), labels).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
