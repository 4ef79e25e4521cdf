"""Token ids in binary shards with constant-time access by document.

A shard holds the ids of a range of doc_ids in ascending order.  A minimal
perfect hash leads from a doc_id to its slot, which stores a fingerprint of
the id and the number of its first record.  Layout, all little-endian:
magic, five 64-bit counts, perfect hash, fingerprints (u4), records of the
slots (u8), distinct keys in order (i8), record ends (u8), ids (u2 or u4).

Defined results: a null or empty text has the end id alone; null doc_ids
come first, as one key; rows that repeat a doc_id are records of one key.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.perfect_hash import PerfectHash, mix
from tallyspark.llm.storage import documents, new_folder, stored
from tallyspark.llm.tokens import TextEncoder, read_tokenizer

MAGIC = b"IDSHARD1"
END_ID = 2
SHARD_ROWS = 10_000
BATCH_DOCS = 500
NO_ID = -2**63


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64), 77) >> np.uint64(32)).astype("<u4")


def write_shard(path: str, doc_ids: np.ndarray, sizes: np.ndarray, parts: list[np.ndarray]) -> None:
    """Write records in ascending order of ``doc_ids``."""
    keys, first = np.unique(doc_ids, return_index=True)
    placed = PerfectHash.build(keys.astype(np.uint64))
    slots = placed.lookup(keys.astype(np.uint64))
    marks, records = np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<u8")
    marks[slots], records[slots] = fingerprints(keys), first
    index = placed.to_bytes()
    width = parts[0].dtype.itemsize if parts else 2
    head = np.array([len(index), len(keys), len(doc_ids), int(sizes.sum()), width], "<u8")
    system, name = fs.FileSystem.from_uri(path)
    with system.open_output_stream(name) as out:
        for part in (MAGIC, head.tobytes(), index, marks.tobytes(), records.tobytes(), keys.astype("<i8").tobytes(),
                     np.cumsum(sizes).astype("<u8").tobytes(), *(p.tobytes() for p in parts)):
            out.write(part)


class TokenShard:
    """One shard read from its file."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        with system.open_input_stream(name) as file:
            data = file.read()
        if data[:8] != MAGIC:
            raise ValueError(f"{path} is not a shard of token ids")
        hash_size, n_keys, n_docs, n_ids, width = np.frombuffer(data, "<u8", 5, 8).tolist()
        self.index = PerfectHash.from_bytes(data[48:48 + hash_size])
        at, arrays = 48 + hash_size, []
        for kind, n in (("<u4", n_keys), ("<u8", n_keys), ("<i8", n_keys), ("<u8", n_docs), (f"<u{width}", n_ids)):
            arrays.append(np.frombuffer(data, kind, n, at))
            at += arrays[-1].nbytes
        self.marks, self.records, self.keys, self.ends, self.ids = arrays

    def record(self, doc_id: int) -> int | None:
        """The first record of ``doc_id``, or None if the shard lacks it."""
        key = np.array([doc_id], dtype=np.int64)
        slot = int(self.index.lookup(key.astype(np.uint64))[0])
        if slot < 0 or self.marks[slot] != fingerprints(key)[0]:
            return None
        return int(self.records[slot])

    def start(self, record: int) -> int:
        return int(self.ends[record - 1]) if record else 0

    def ids_of(self, record: int) -> np.ndarray:
        return self.ids[self.start(record):int(self.ends[record])]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID,
                      shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Write ``docs`` as shards below ``folder``; return their list (path,
    first_key, n_tokens, base), base being the ids in all shards before."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                       F.col("text").cast("string"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, sizes, parts = TextEncoder.of(tokenizer), [], [], []
        for whole in batches:
            for at in range(0, len(whole), BATCH_DOCS):
                batch = whole.slice(at, BATCH_DOCS)
                ids, bounds = encoder.encode(batch.column("text"))
                parts.append(np.insert(ids, bounds[1:], end_id))
                sizes.append(np.diff(bounds) + 1)
                keys.append(batch.column("doc_id").to_numpy())
        if keys:
            keys, sizes = np.concatenate(keys), np.concatenate(sizes)
            path = f"{folder}/{uuid.uuid4().hex}.ids"
            write_shard(path, keys, sizes, parts)
            yield pa.RecordBatch.from_pydict({"path": [path], "first_key": [int(keys[0])], "n_tokens": [int(sizes.sum())]})

    shards = 1 + docs.count() // shard_rows
    written = stored(docs.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write, "path string, first_key bigint, n_tokens bigint"), "shards")
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(shards: DataFrame) -> DataFrame:
    """One row per document of the listed shards, each found by its key:
    doc_id, start (ids of all documents before), n_tokens, ids_crc32."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["base"]):
                shard, rows = TokenShard(path), []
                firsts = [shard.record(key) for key in shard.keys]
                for key, first, end in zip(shard.keys.tolist(), firsts, [*firsts[1:], len(shard.ends)]):
                    for record in range(first, end):
                        ids = shard.ids_of(record)
                        rows.append((None if key == NO_ID else key, base + shard.start(record), len(ids),
                                     zlib.crc32(ids.astype("<u4").tobytes())))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    return shards.repartition(1 + shards.count(), "path").mapInPandas(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and list them from the files."""
    return read_token_files(write_token_files(documents(spark, data_dir), read_tokenizer(), new_folder(spark, "ids")))
