"""Near-duplicate detection with fast similarity sketching.

Documents with equal shingle sets form one class.  Classes are sketched, and
bands of sketch values put similar classes into common buckets.  Every class
is first checked against the best of its buckets' pivots; after that, only
buckets that still hold several components compare their members: by sketch,
and, where two may be similar and are not yet connected, by full shingle sets.
No bucket is capped, and no pair within a component is ever listed.

Defined results: a null text counts as empty; a document without words is
linked with nothing; copies share a component; rows that repeat a doc_id take
part one by one, and null ids are ignored when a component is named.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tallyspark.llm.components import connected_components
from tallyspark.llm.shingles import shingle_sets, sketches
from tallyspark.llm.storage import documents, stored

BANDS, BAND_SIZE = 24, 5
BINS = BANDS * BAND_SIZE
SLACK = 0.13  # four standard deviations of a similarity estimated from BINS values
BLOCK_ROWS = 2_000
GROUP_ROWS = 20_000
SET_ROWS = 2_000


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def with_set_ids(docs: DataFrame, width: int, sketched: bool = False) -> DataFrame:
    """``docs`` with ``_node`` (the id of the text's shingle set) and
    ``_n_shingles``; with ``_sketch`` in place of the text if ``sketched``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1_000):
                batch = whole.slice(start, 1_000)
                sets = list(shingle_sets(batch.column("text"), width))
                columns = {name: batch.column(name) for name in batch.schema.names}
                if sketched:
                    columns.pop("text")
                    columns["_sketch"] = pa.array([row.tobytes() for row in sketches(sets, BINS)], pa.binary())
                columns["_node"] = pa.array([_set_id(s) for s in sets], pa.binary())
                columns["_n_shingles"] = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_pydict(columns)

    fields = [f for f in docs.schema.fields if not (sketched and f.name == "text")]
    if sketched:
        fields.append(StructField("_sketch", BinaryType()))
    return docs.mapInArrow(add, StructType([*fields, StructField("_node", BinaryType()),
                                            StructField("_n_shingles", LongType())]))


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate([x, y]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _full_sets(docs: DataFrame, classes: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node, shingles`` for the ``nodes``, computed again from their texts."""
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_pydict({"node": pa.array([_set_id(s) for s in sets], pa.binary()),
                                              "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    ids = nodes.distinct().join(classes, "node").select("doc_id").distinct()
    found = (docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi").select("text")
             .mapInArrow(full_sets, "node binary, shingles binary"))
    return stored(found.dropDuplicates(["node"]), "shingle-sets")


def _confirmed(docs: DataFrame, classes: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                    for x, y in zip(batch.column("set_a"), batch.column("set_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = _full_sets(docs, classes, pairs.select(F.explode(F.array("a", "b")).alias("node")), width)
    joined = (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
              .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a"))
    return stored(joined.mapInArrow(similar, "a binary, b binary"), "links")


def _promising(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose sketches agree in at least ``least`` of the bins."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, BINS)
                    for c in ("sketch_a", "sketch_b"))
            agreed = (x == y).mean(axis=1)
            columns = [batch.column("a"), batch.column("b"), pa.array(agreed)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "agreed"]).filter(pa.array(agreed >= least))

    return (pairs.join(classes.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b")
            .join(classes.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a")
            .mapInArrow(estimate, "a binary, b binary, agreed double"))


def _in_blocks(rows: DataFrame, group_rows: int):
    """Group ``rows`` (bucket, band, node, component, ...) for comparison.

    In each bucket, only the members outside its commonest component
    (``is_row``) meet all others, in blocks of at most BLOCK_ROWS by
    BLOCK_ROWS; small buckets share a group.
    """
    sizes = rows.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    split = (sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                         F.sum("n").alias("n_all"), F.max("n").alias("n_main"))
             .filter("n_all > n_main")
             .select("bucket", "main", F.ceil((F.col("n_all") - F.col("n_main")) / BLOCK_ROWS).alias("rows"),
                     F.ceil(F.col("n_all") / BLOCK_ROWS).alias("cols")))
    open_ = stored(rows.join(split, "bucket"), "open-buckets")
    groups = 1 + open_.count() // group_rows

    def side(part: DataFrame, own: str, other: str, is_row: bool) -> DataFrame:
        return part.select(
            *rows.columns, F.lit(is_row).alias("is_row"), F.pmod(F.xxhash64("node"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other))

    both = side(open_.filter("component != main"), "rows", "cols", True).unionByName(side(open_, "cols", "rows", False))
    return both.groupBy(F.pmod(F.xxhash64("bucket", "rows", "cols"), F.lit(groups)).alias("group"))


def _meetings(rows: pd.DataFrame, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's number with those of its promising partners from other
    components, the best first; a pair meets only in its first common band."""
    place = rows.groupby(["bucket", "rows", "cols"], sort=False).ngroup().to_numpy()
    order = np.argsort(place, kind="stable")
    ends = np.cumsum(np.bincount(place))
    values = np.frombuffer(b"".join(rows["sketch"]), "<u2").reshape(-1, BINS)
    parts = pd.factorize(rows["component"].map(bytes))[0]
    is_row, bands = rows["is_row"].to_numpy(), rows["band"].to_numpy()
    for members in np.split(order, ends[:-1]):
        others = members[~is_row[members]]
        for i in members[is_row[members]]:
            same = values[others] == values[i]
            agreed = same.mean(axis=1)
            first = same.reshape(-1, BANDS, BAND_SIZE).all(axis=2).argmax(axis=1)
            good = (agreed >= least) & (parts[others] != parts[i]) & (first == bands[i])
            if good.any():
                yield i, others[good][np.argsort(-agreed[good], kind="stable")]


def _across(docs: DataFrame, members: DataFrame, classes: DataFrame, links: DataFrame, width: int,
            percent: int) -> DataFrame:
    """Links between different components of one bucket, as many as it takes
    to join them: sketches name the members that may have such links, and
    their full sets decide."""
    least = percent / 100 - SLACK
    labels = connected_components(links)
    labelled = (members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
                .join(classes.select("node", "sketch"), "node"))

    def name(rows: pd.DataFrame) -> pd.DataFrame:
        named = set()
        for i, partners in _meetings(rows, least):
            named.update([i, *partners])
        return rows.iloc[sorted(named)][["bucket", "node"]]

    named = stored(_in_blocks(labelled, GROUP_ROWS).applyInPandas(name, "bucket bigint, node binary").distinct(),
                   "promising-members")
    sets = _full_sets(docs, classes, named.select("node"), width)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, parts = rows["node"].map(bytes).to_numpy(), rows["component"].map(bytes).to_numpy()
        sets, root, found = [np.frombuffer(x, np.uint64) for x in rows["shingles"]], {}, []

        def top(part: bytes) -> bytes:
            while part in root:
                part = root[part]
            return part

        for i, partners in _meetings(rows, least):
            for j in partners:
                x, y = top(parts[i]), top(parts[j])
                if x != y and _similar(sets[i], sets[j], percent):
                    root[max(x, y)] = min(x, y)
                    found.append((nodes[i], nodes[j]))
        return pd.DataFrame(found, columns=["a", "b"])

    return stored(_in_blocks(labelled.join(named, ["bucket", "node"], "left_semi").join(sets, "node"), SET_ROWS)
                  .applyInPandas(link, "a binary, b binary"), "crossing-links")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, node, n_shingles, component, component_id.

    Documents are linked when ``100 * intersection >= percent * union`` of
    their sets of ``width``-word shingles; ``component_id`` is the smallest
    doc_id that can be reached over links.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = stored(with_set_ids(docs, width, sketched=True), "sketches")
    classes = stored(rows.filter("_n_shingles > 0").groupBy(F.col("_node").alias("node")).agg(
        F.min("doc_id").alias("doc_id"), F.min("_sketch").alias("sketch")), "classes")
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substr("sketch", i * (2 * BAND_SIZE) + 1, F.lit(2 * BAND_SIZE))))
    members = classes.select("node", F.posexplode(bands).alias("band", "bucket"))
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("low"), F.max("node").alias("high"),
        F.min_by("node", F.xxhash64("node")).alias("middle")).filter("low != high")
    members = stored(members.join(pivots, "bucket"), "buckets")
    stars = (members.select("node", F.explode(F.array("low", "high", "middle")).alias("pivot")).filter("node != pivot")
             .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct())
    near = _promising(stars, classes, percent / 100 - SLACK)
    ways = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("way")
    best = (near.select(ways, "agreed").groupBy("way.node").agg(F.max_by("way.other", F.struct("agreed", "way.other")).alias("other"))
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    links = _confirmed(docs, classes, stored(best, "best-pairs"), width, percent)
    links = links.unionByName(_across(docs, members.select("node", "band", "bucket"), classes, links, width, percent))
    labels = connected_components(links)
    labelled = classes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), "doc_id")
    names = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labelled.drop("doc_id").join(names, "component")
    filled = rows.filter("_n_shingles > 0").join(named, F.col("_node") == F.col("node")).select(
        rows["doc_id"], "node", F.col("_n_shingles").alias("n_shingles"), "component", "component_id")
    empty = rows.filter("_n_shingles = 0").select(
        "doc_id", F.col("_node").alias("node"), F.col("_n_shingles").alias("n_shingles"),
        F.lit(None).cast("binary").alias("component"), F.col("doc_id").alias("component_id"))
    return filled.unionByName(empty)


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document for each component, the smallest doc_id's;
    documents without words all stay."""
    found = stored(near_duplicates(docs, width, percent), "near-duplicates")
    kept = found.filter("n_shingles > 0").groupBy("component").agg(
        F.min(F.struct("doc_id", "node")).alias("row")).select("row.*")
    keyed = with_set_ids(docs, width)
    match = keyed["doc_id"].eqNullSafe(kept["doc_id"]) & (keyed["_node"] == kept["node"])
    stay = keyed.filter("_n_shingles > 0").join(kept, match, "left_semi").dropDuplicates(["doc_id", "_node"])
    return stay.unionByName(keyed.filter("_n_shingles = 0")).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by three-word shingles."""
    found = near_duplicates(documents(spark, data_dir), width=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
