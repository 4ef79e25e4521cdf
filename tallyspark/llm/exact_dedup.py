"""Exact deduplication against an index of known texts.

Texts are equal when identical after lower-casing A-Z.  Distinct digests that
are already known (the history) are indexed by minimal perfect hashes, one
for each slice of the digest space; a slot holds the full digest, the
winner's id and the group's size.  Documents look their digest up, and the
digest in the slot is compared byte by byte; documents that are not members
are grouped among themselves.

Defined results: a null text counts as empty, and empty texts are equal to
each other; the largest doc_id of a group stays, a null id being smaller than
any other; of rows that repeat both text and doc_id, all carry the same
verdict (``drop_duplicates`` keeps one of them).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyspark.llm.perfect_hash import PerfectHash
from tallyspark.llm.storage import documents, stored

SLICE_KEYS = 1_000
GROUP_ROWS = 4_000


def text_digests(docs: DataFrame, name: str = "digest") -> DataFrame:
    """``docs`` with the SHA-256 of each text, A-Z taken in lower case."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch.column("text").cast(pa.string()), "")).cast(pa.binary())
            found = [hashlib.sha256(t.as_buffer()).digest() for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())],
                                             [*batch.schema.names, name])

    return docs.mapInArrow(digests, StructType([*docs.schema.fields, StructField(name, BinaryType())]))


def winners(digests: DataFrame) -> DataFrame:
    """One row for each distinct digest: the id that stays and the count."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                         F.count(F.lit(1)).alias("group_size"))


def _slice_of(slices: int):
    return F.pmod(F.conv(F.substring(F.hex("digest"), 1, 8), 16, 10).cast("bigint"), F.lit(slices))


def _keys(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)[:, 1]


def build_index(history: DataFrame, slices: int) -> DataFrame:
    """Perfect-hash index of ``history`` (digest, keep_id, group_size), one
    row for each of ``slices`` slices of the digest space."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        digests = rows["digest"].map(bytes).to_numpy()
        placed = PerfectHash.build(_keys(digests))
        order = np.argsort(placed.lookup(_keys(digests)))
        return pd.DataFrame({
            "slice": [rows["slice"].iloc[0]], "hash": [placed.to_bytes()],
            "digests": [b"".join(digests[order])],
            "keep_ids": [rows["keep_id"].astype("Int64").to_numpy(dtype=object, na_value=None)[order].tolist()],
            "sizes": [rows["group_size"].to_numpy()[order].tolist()]})

    return history.withColumn("slice", _slice_of(slices)).groupBy("slice").applyInPandas(
        build, "slice bigint, hash binary, digests binary, keep_ids array<bigint>, sizes array<bigint>")


def look_up(digests: DataFrame, index: DataFrame, slices: int) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` of the index, null for nonmembers.

    A slice that many rows ask for (copies of one text) is answered by
    several tasks, each with its own copy of that small index slice.
    """
    asked = digests.withColumn("slice", _slice_of(slices))
    shares = asked.groupBy("slice").count().select(
        "slice", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("shares"))
    asked = asked.join(shares, "slice").withColumn(
        "share", F.pmod(F.xxhash64("doc_id"), F.col("shares")).cast("int")).drop("shares")
    copies = index.join(shares, "slice").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")

    def answer(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "digest": rows["digest"]})
        keep, size = np.full(len(rows), None, dtype=object), np.full(len(rows), None, dtype=object)
        if len(rows) and len(known):
            entry = known.iloc[0]
            digests = rows["digest"].map(bytes).to_numpy()
            slot = PerfectHash.from_bytes(entry["hash"]).lookup(_keys(digests))
            full = np.frombuffer(entry["digests"], dtype="V32")
            same = (slot >= 0) & (full[slot] == np.frombuffer(b"".join(digests), dtype="V32"))
            keep[same] = np.asarray(entry["keep_ids"], dtype=object)[slot[same]]
            size[same] = np.asarray(entry["sizes"], dtype=object)[slot[same]]
        out["keep_id"], out["group_size"] = pd.array(keep, dtype="Int64"), pd.array(size, dtype="Int64")
        return out

    return asked.groupBy("slice", "share").cogroup(copies.groupBy("slice", "share")).applyInPandas(
        answer, "doc_id bigint, digest binary, keep_id bigint, group_size bigint")


def find_duplicates(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per document: doc_id, digest, keep_id, group_size, kept.

    ``history`` (digest, keep_id, group_size) names texts already known, as
    ``winners`` returns them; without it, the digests that repeat within
    ``docs`` are the history.
    """
    ids_and_texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    digests = stored(text_digests(ids_and_texts).drop("text"), "digests")
    if history is None:
        history = winners(digests).filter("group_size > 1")
    history = stored(history, "known-digests")
    slices = 1 + history.count() // SLICE_KEYS
    answered = stored(look_up(digests, build_index(history, slices), slices), "looked-up")
    members = answered.filter("group_size is not null")
    others = answered.filter("group_size is null").select("doc_id", "digest")
    grouped = others.join(winners(others), "digest").select("doc_id", "digest", "keep_id", "group_size")
    return members.unionByName(grouped).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, the largest doc_id's."""
    def row_key(digest: str):
        return F.concat_ws(":", F.hex(digest), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))

    kept = find_duplicates(docs).filter("kept").select(row_key("digest").alias("_row_key")).distinct()
    keyed = text_digests(docs, "_text_digest").withColumn("_row_key", row_key("_text_digest"))
    return keyed.join(kept, "_row_key").dropDuplicates(["_row_key"]).select(*docs.columns)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return find_duplicates(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
