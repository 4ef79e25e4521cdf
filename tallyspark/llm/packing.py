"""Packing tokenised documents into sequences of a fixed window.

Documents longer than the window are cut into whole windows and a rest.  The
lengths of all pieces are counted in classes; non-negative least squares
decides how often each short combination of classes that fills a window is
used, and the pieces left over after rounding are packed greedily, the
longest first.  Only the histogram and the plan, whose sizes depend on the
window alone, pass through the driver.

Documents that have a training order are packed range by range of that order,
each range in one task, and the sequences are numbered in the same order.  So
a sequence only holds documents that stand near each other.

Defined results: a null or empty text is a document of the end id alone;
repeated rows are packed one by one; an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.numbering import numbered
from tallyspark.llm.storage import documents, stored
from tallyspark.llm.tokens import TextEncoder, read_tokenizer

WINDOW = 2048
END_ID = 1
CLASSES = 128
BATCH_DOCS = 500
RANGE_SLOTS = 1_024  # of up to 8 documents each: enough pieces to fill windows well
PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def cut_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int, order: str | None = None) -> DataFrame:
    """Pieces of at most ``window`` ids of each document, with a checksum and
    the document's place in the ``order``, if there is one."""
    places = [F.col(order).cast("bigint").alias("place")] if order else []
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["place"] * len(places)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(tokenizer)
        for whole in batches:
            for at in range(0, len(whole), BATCH_DOCS):
                batch = whole.slice(at, BATCH_DOCS)
                ids, bounds = encoder.encode(batch.column("text"))
                rows = []
                kept = zip(*[batch.column(c).to_pylist() for c in ["doc_id", *names[5:]]])
                for (doc_id, *place), start, end in zip(kept, bounds[:-1], bounds[1:]):
                    own = np.append(ids[start:end].astype("<u4"), np.uint32(end_id))
                    for first in range(0, len(own), window):
                        piece = own[first:first + window]
                        rows.append((doc_id, first, len(piece), zlib.crc32(piece.tobytes()), len(own), *place))
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *places).mapInArrow(
        cut, PIECE + ", place bigint" * len(places))


def combinations(classes: int) -> list[tuple[int, ...]]:
    """All ways to fill ``classes`` with one, two or three lengths."""
    pairs = [(a, classes - a) for a in range((classes + 1) // 2, classes)]
    triples = [(a, b, classes - a - b) for a in range(1, classes) for b in range(1, a + 1) if 1 <= classes - a - b <= b]
    return [(classes,), *pairs, *triples]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray, rounds: int = 1_000) -> np.ndarray:
    """The x >= 0 that minimises |matrix x - target|, by an active set."""
    x, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], dtype=bool)
    for _ in range(rounds):
        slope = np.where(active, -np.inf, matrix.T @ (target - matrix @ x))
        if slope.max() <= 1e-9 * (1 + np.abs(target).max()):
            break
        active[slope.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            below = active & (trial <= 1e-12)
            if not below.any():
                break
            step = (x[below] / np.maximum(x[below] - trial[below], 1e-300)).min()
            x += step * (trial - x)
            active &= x > 1e-12
        x = trial
    return x


def pack_classes(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of length classes with their repeat counts, which use up
    the ``histogram`` (pieces of each class 1..n, at index 0..n-1)."""
    left, classes = histogram.astype(np.int64).copy(), len(histogram)
    combos = combinations(classes)
    matrix = np.zeros((classes, len(combos)))
    for column, combo in enumerate(combos):
        np.add.at(matrix[:, column], np.array(combo) - 1, 1)
    solved = non_negative_least_squares(matrix, left.astype(float))
    packed = []

    def use(combo: tuple[int, ...], times: int) -> None:
        sizes, many = np.unique(combo, return_counts=True)
        times = int(min(times, (left[sizes - 1] // many).min()))
        if times:
            left[sizes - 1] -= times * many
            packed.append((combo, times))

    for column in np.argsort(-solved, kind="stable"):
        if solved[column] >= 1:
            use(combos[column], int(solved[column]))
    while left.any():
        combo, space = [], classes
        for size in range(classes, 0, -1):
            many = min(int(left[size - 1]), space // size)
            combo += [size] * many
            space -= size * many
        use(tuple(combo), int(left.max()))
    return packed


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset."""
    width = -(-window // CLASSES)
    pieces = stored(cut_pieces(docs, tokenizer, window, end_id).withColumn(
        "size", F.ceil(F.col("length") / width).cast("int")), "pieces")
    histogram = np.zeros(-(-window // width), dtype=np.int64)
    for row in pieces.groupBy("size").count().collect():
        histogram[row["size"] - 1] = row["count"]
    taken, begins, shifts, sequence = np.zeros_like(histogram), [], [], 0
    for combo, times in pack_classes(histogram):
        for size in combo:  # the next ``times`` pieces of this class go to these sequences
            begins.append((size, taken[size - 1]))
            shifts.append(sequence - taken[size - 1])
            taken[size - 1] += times
        sequence += times
    order = sorted(range(len(begins)), key=begins.__getitem__)
    keys = np.array([(begins[i][0] << 48) + int(begins[i][1]) for i in order], dtype=np.int64)
    moves = np.array([shifts[i] for i in order], dtype=np.int64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            key = (rows["size"].to_numpy(np.int64) << 48) + rows["number"].to_numpy(np.int64)
            rows["sequence_id"] = rows["number"] + moves[np.searchsorted(keys, key, side="right") - 1]
            yield rows.drop(columns=["size", "number"])

    placed = numbered(pieces, "size", ["doc_id", "start", "ids_crc32"], "number").select(
        *pieces.columns, "number").mapInPandas(
        place, f"{PIECE}, sequence_id bigint")
    return with_offsets(placed)


def with_offsets(placed: DataFrame) -> DataFrame:
    """Add where each piece begins in its sequence."""
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def sequences_in_order(sizes: np.ndarray, classes: int) -> np.ndarray:
    """The sequence of each piece, for pieces of these length classes in their
    training order.  Sequences are numbered by their first piece."""
    waiting = [np.flatnonzero(sizes == size) for size in range(classes + 1)]
    taken, sequence, count = [0] * (classes + 1), np.zeros(len(sizes), dtype=np.int64), 0
    for combo, times in pack_classes(np.bincount(sizes, minlength=classes + 1)[1:]):
        for size in combo:
            sequence[waiting[size][taken[size]:taken[size] + times]] = np.arange(count, count + times)
            taken[size] += times
        count += times
    first = np.full(count, len(sizes))
    np.minimum.at(first, sequence, np.arange(len(sizes)))
    return np.argsort(np.argsort(first))[sequence]


def pack_in_order(docs: DataFrame, tokenizer: str, order: str, window: int = WINDOW, end_id: int = END_ID,
                  range_slots: int = RANGE_SLOTS) -> DataFrame:
    """The columns of ``pack``, with sequences that follow the column
    ``order``: each holds documents of one range of ``range_slots`` values."""
    width = -(-window // CLASSES)

    def pack_range(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("place", "doc_id", "start", "ids_crc32")])
        sizes = -(-rows.column("length").to_numpy() // width)
        sequence = sequences_in_order(sizes, -(-window // width))
        return rows.drop_columns(["place"]).append_column("own_sequence", pa.array(sequence))

    pieces = cut_pieces(docs, tokenizer, window, end_id, order).withColumn(
        "range", F.floor(F.col("place") / range_slots))
    packed = stored(pieces.groupBy("range").applyInArrow(
        pack_range, f"{PIECE}, range bigint, own_sequence bigint"), "packed-ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = packed.groupBy("range").agg((F.max("own_sequence") + 1).alias("sequences")).select(
        "range", F.coalesce(F.sum("sequences").over(earlier), F.lit(0)).alias("base"))
    return with_offsets(packed.join(F.broadcast(bases), "range").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("base") + F.col("own_sequence")).alias("sequence_id")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the packed sequences."""
    return pack(documents(spark, data_dir), read_tokenizer())
