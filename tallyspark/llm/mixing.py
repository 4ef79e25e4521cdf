"""Interleaving the documents of several sources by target weights.

Every source's documents form blocks, and a slot holds one block.  In the
ideal order all sources flow at once, each at its exact weight, and a source
that runs out leaves its share to the others by their weights.  A block may
take a slot once its flow has begun; of those the block whose flow ends first
is taken.  That keeps each source within one block of its exact target at any
time, however long the order is.  The driver steps through the slots but keeps
only the blocks used at the start of each period; the executors lay out the
periods from there.  Each document appears once.

Defined results: a null source is a source of its own; sources without a
weight in a given table of weights raise an error; an empty table gives an
empty schedule; repeated rows each get their own place.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.numbering import numbered
from tallyspark.llm.storage import documents, stored

BLOCK_ROWS = 8
PERIOD = 1_000
TEMPERATURE = 0.7


def take_turns(blocks: list[int], weights: list[float], used: list[int], start: int, length: int) -> list[int]:
    """The source at each of ``length`` slots from ``start`` on.  ``used`` has
    the blocks that each source has given before, and is brought up to date."""
    sizes, rates = np.array(blocks, dtype=float), np.array(weights, dtype=float)
    ends = sizes / rates
    by_end = np.argsort(ends, kind="stable")
    open_rates = np.append(np.cumsum(rates[by_end][::-1])[::-1][1:], 0.0)
    ended_at = np.cumsum(sizes[by_end]) + ends[by_end] * open_rates  # the slot at which each source runs out
    flow = np.interp(np.arange(start + 1, start + length + 1), [0.0, *ended_at], [0.0, *ends[by_end]])
    waiting = [(used[s] / weights[s], s) for s in range(len(blocks)) if used[s] < blocks[s]]
    heapq.heapify(waiting)
    ready: list[tuple[float, int]] = []
    turns = []
    for now in (flow * (1 - 1e-12)).tolist():  # a flow that begins as the slot ends has not begun, whatever the rounding
        while waiting and (waiting[0][0] < now or not ready):
            source = heapq.heappop(waiting)[1]
            heapq.heappush(ready, ((used[source] + 1) / weights[source], source))
        source = heapq.heappop(ready)[1]
        turns.append(source)
        used[source] += 1
        if used[source] < blocks[source]:
            heapq.heappush(waiting, (used[source] / weights[source], source))
    return turns


def earliest_deadline_first(shares: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks if its weight is their number."""
    names, counts = list(shares), list(shares.values())
    slots: dict[str, list[int]] = {s: [] for s in names}
    for slot, source in enumerate(take_turns(counts, counts, [0] * len(names), 0, sum(counts))):
        slots[names[source]].append(slot)
    return slots


def planned_slots(spark: SparkSession, blocks: dict[str, int], weights: dict[str, float], period: int) -> DataFrame:
    """``_source, block, slot`` for every block of every source."""
    names = sorted(blocks)
    counts, rates, total = [blocks[s] for s in names], [float(weights[s]) for s in names], sum(blocks.values())
    used, periods = [0] * len(names), []
    for start in range(0, total, period):
        periods.append((start, list(used)))
        if start + period < total:
            take_turns(counts, rates, used, start, period)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, before in zip(batch.column("start").to_pylist(), batch.column("used").to_pylist()):
                given, rows = list(before), []
                turns = take_turns(counts, rates, list(before), start, min(period, total - start))
                for slot, source in enumerate(turns, start):
                    rows.append((names[source], given[source], slot))
                    given[source] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["_source", "block", "slot"])

    return spark.createDataFrame(periods, "start bigint, used array<bigint>").mapInArrow(
        lay_out, "_source string, block bigint, slot bigint")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS,
                period: int = PERIOD, temperature: float = TEMPERATURE) -> DataFrame:
    """``doc_id, source, source_row, block, slot`` for each row of ``docs``.

    Without ``weights``, a source's target weight is its number of documents
    to the power ``temperature``, which raises small sources.  One row for
    each source, and one for each ``period`` slots, pass through the driver.
    """
    spark = docs.sparkSession
    rows = stored(docs.select("doc_id", "source", F.to_json(F.struct("source")).alias("_source")), "source-rows")
    counts = {r["_source"]: r["count"] for r in rows.groupBy("_source").count().collect()}
    if weights is None:
        targets = {s: n ** temperature for s, n in counts.items()}
    else:
        named = {r["_source"]: weights.get(r["source"]) for r in rows.select("_source", "source").distinct().collect()}
        if missing := [s for s, w in named.items() if not w or w <= 0]:
            raise ValueError(f"no positive weight for the sources {missing}")
        targets = named
    slots = planned_slots(spark, {s: -(-n // block_rows) for s, n in counts.items()}, targets, period)
    placed = numbered(rows, "_source", ["doc_id"], "source_row").withColumn(
        "block", F.floor(F.col("source_row") / block_rows))
    return placed.join(slots, ["_source", "block"]).select("doc_id", "source", "source_row", "block", "slot")


def with_slots(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with the ``slot`` of each row's block, sorted by it.  Rows
    with the same id share the place of one of them."""
    order = mix_sources(docs, weights).select("doc_id", "slot", "source_row").dropDuplicates(["doc_id"])
    match = docs["doc_id"].eqNullSafe(order["doc_id"])
    return docs.join(order, match).orderBy("slot", "source_row").select(*[docs[c] for c in docs.columns], "slot")


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` sorted by the slots of their sources' blocks."""
    return with_slots(docs, weights).drop("slot")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in the training order."""
    return mix_sources(documents(spark, data_dir))
