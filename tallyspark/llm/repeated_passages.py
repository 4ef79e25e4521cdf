"""Removing byte passages that occur more than once in a corpus.

Every string of ``length`` bytes (a window) that starts in two places is
found, whatever the distance, and all bytes that such windows cover go.
Neither the suffixes nor the windows are listed one by one.  Windows are
first taken together by their anchor, the position of the smallest hashed
short string inside them, which equal windows share.  Such a range of
windows is settled at once if its whole span occurs twice, or if the core
that all of its windows contain occurs once; only the other ranges are split
and looked at again, at last window by window.

Defined results: a null or short text loses nothing; matches never cross
texts; rows that repeat a text are matches of each other; the order of rows
has no influence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.perfect_hash import mix
from tallyspark.llm.shingles import BASE, BYTE_VALUES, bytes_of, chunks, own_buffers, powers
from tallyspark.llm.storage import documents, stored

LENGTH = 400
GRAM = 48
GRIDS = (16, 1)
POSITION = np.uint64(2**28 - 1)
RANGES = "key bigint, first int, windows int, anchor int, core bigint, span bigint"


class HashedBytes:
    """Hashes of any slice of some bytes in constant time."""

    def __init__(self, data: np.ndarray):
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data))[:-1])])
        self.back = powers(pow(BASE, -1, 2**64), len(data))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.back[start], 3)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_ranges(texts: pa.Array, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranges of windows with a common anchor, for each chunk of texts: text
    number, first, windows, anchor, core and span, positions being relative
    to the text."""
    done = 0
    for chunk in chunks(texts):
        data, bounds = bytes_of(chunk)
        ends = np.repeat(bounds[1:], np.diff(bounds))
        starts = np.flatnonzero(np.arange(len(data)) + length <= ends)
        if len(starts):
            hashed = HashedBytes(data)
            at = np.arange(len(data) - gram + 1)
            grams = hashed.of(at, at + gram)
            marks = (grams & ~POSITION) | at.astype(np.uint64)
            anchors = (_smallest(marks, length - gram + 1)[starts] & POSITION).astype(np.int64)
            new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(anchors) != 0)]))
            first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
            anchor, text = anchors[new], np.searchsorted(bounds, starts[new], side="right") - 1
            span = hashed.of(first, last + length) ^ mix(last - first, 4)
            yield text + done, first - bounds[text], last - first + 1, anchor - bounds[text], grams[anchor], span
        done += len(chunk)


def split_ranges(data: np.ndarray, first: np.ndarray, windows: np.ndarray, anchor: np.ndarray, length: int,
                 grid: int) -> tuple[np.ndarray, ...]:
    """The ranges of one text cut at multiples of ``grid`` from the anchor:
    first, windows, anchor, core, span."""
    hashed = HashedBytes(data)
    owner = np.repeat(np.arange(len(first)), windows)
    starts = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = (anchor[owner] - starts) // grid
    new = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(place) != 0)]))
    low, high = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    anchors = anchor[owner[new]]
    inner = anchors - place[new] * grid
    core = hashed.of(inner, inner - grid + 1 + length)
    return low, high - low + 1, anchors, core, hashed.of(low, high + length) ^ mix(high - low, 4)


def _compare(ranges: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The byte intervals (key, first, end) of ranges whose span repeats, and
    one range for each distinct span that shares its core with others."""
    shared = ranges.groupBy("core").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    busy = stored(ranges.join(shared, "core", "left_semi"), "shared-cores")
    spans = stored(busy.groupBy("core", "span").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "windows", "anchor")).alias("one")), "spans")
    repeated = busy.join(spans.filter("n > 1"), ["core", "span"], "left_semi").select(
        "key", "first", (F.col("first") + F.col("windows") + (length - 1)).alias("end"))
    open_ = spans.join(spans.groupBy("core").count().filter("count > 1"), "core", "left_semi").select("one.*")
    return repeated, open_


def repeated_intervals(keyed: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``key, intervals`` of the texts (key, text) with repeated passages:
    sorted, disjoint byte intervals as pairs of 32-bit numbers."""
    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for text, *rest, core, span in anchored_ranges(own_buffers(batch.column("text")), length, gram):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[text]), *(pa.array(x.astype(np.int32)) for x in rest),
                     pa.array(core.view(np.int64)), pa.array(span.view(np.int64))],
                    ["key", "first", "windows", "anchor", "core", "span"])

    def split(grid: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, text, parts in zip(*(batch.column(c) for c in ("key", "text", "parts"))):
                    data = np.frombuffer(text.as_py().encode(), np.uint8)
                    old = [parts.values.field(c).to_numpy().astype(np.int64) for c in ("first", "windows", "anchor")]
                    *rest, core, span = split_ranges(data, *old, length, grid)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(core), key.as_py())), *(pa.array(x.astype(np.int32)) for x in rest),
                         pa.array(core.view(np.int64)), pa.array(span.view(np.int64))],
                        ["key", "first", "windows", "anchor", "core", "span"])
        return run

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for parts in batch.column("parts"):
                first, end = (parts.values.field(c).to_numpy() for c in ("first", "end"))
                order = np.argsort(first, kind="stable")
                first, end = first[order], np.maximum.accumulate(end[order])
                new = np.concatenate([[True], first[1:] > end[:-1]])
                last = np.append(np.flatnonzero(new)[1:], len(first)) - 1
                merged.append(np.column_stack([first[new], end[last]]).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(merged, pa.binary())], ["key", "intervals"])

    ranges = stored(keyed.mapInArrow(anchored, RANGES), "ranges")
    found, open_ = _compare(ranges, length)
    for grid in GRIDS:
        open_ = stored(open_, "open-ranges")
        wanted = open_.groupBy("key").agg(F.collect_list(F.struct("first", "windows", "anchor")).alias("parts"))
        texts = keyed.join(wanted, "key").select("key", "text", "parts")
        more, open_ = _compare(stored(texts.mapInArrow(split(grid), RANGES), "ranges"), length)
        found = found.unionByName(more)
    return stored(found.groupBy("key").agg(F.collect_set(F.struct("first", "end")).alias("parts")).mapInArrow(
        merge, "key bigint, intervals binary"), "intervals")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, kept (the bytes that stay), n_bytes, n_removed, n_spans`` for
    each row of ``docs``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("bigint"), text.alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    intervals = repeated_intervals(keyed.select("key", "text"), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("intervals").to_pylist()):
                data, at, kept = text.encode(), 0, []
                spans = np.frombuffer(gone or b"", "<i4").reshape(-1, 2).tolist()
                for first, end in spans:
                    kept.append(data[at:first])
                    at = end
                kept = b"".join([*kept, data[at:]])
                rows.append((kept, len(data), len(data) - len(kept), len(spans)))
            kept, *numbers = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return keyed.join(intervals, "key", "left").select("doc_id", "text", "intervals").mapInArrow(
        cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without its repeated passages."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.length("kept").cast("bigint").alias("n_kept"))
