"""Exact, near and passage deduplication and line links against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyspark.llm.components import connected_components
from tallyspark.llm.exact_dedup import drop_duplicates, find_duplicates
from tallyspark.llm.near_dedup import drop_near_duplicates, near_duplicates
from tallyspark.llm.perfect_hash import PerfectHash
from tallyspark.llm.repeated_passages import remove_repeats
from tests.llm.corpora import SCHEMA, odd_corpus

ROWS = odd_corpus()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def ordered(rows):
    return sorted(tuple((v is not None, v or 0) if not isinstance(v, (str, bytes, bytearray)) else bytes(v, "utf-8") if isinstance(v, str) else bytes(v)
                        for v in row) for row in rows)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[lower(text)].append(-1 if doc_id is None else doc_id)
    want = []
    for doc_id, text, *_ in ROWS:
        keep = max(groups[lower(text)])
        keep = None if keep < 0 else keep
        want.append((doc_id, keep, len(groups[lower(text)]), doc_id == keep, hashlib.sha256(lower(text).encode()).digest()))
    got = find_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "digest").collect()
    assert ordered(got) == ordered(want)


def test_dropped_duplicates_leave_each_text_once(docs):
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(lower(r["text"]) for r in kept.collect()) == sorted({lower(t) for _, t, *_ in ROWS})


def test_perfect_hash_numbers_every_key():
    keys = np.random.default_rng(1).integers(0, 2**63, 5_000, dtype=np.uint64)
    built = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(built.lookup(keys)) == list(range(5_000))


def word_sets(width):
    for _, text, *_ in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        yield frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def near_groups(width, percent):
    sets = list(word_sets(width))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((ROWS[i][0] for i in range(len(sets)) if group[i] == g and ROWS[i][0] is not None), default=None)
             for g in set(group)}
    return [(row[0], len(s), names[g] if s else row[0]) for row, s, g in zip(ROWS, sets, group)], len(set(group))


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, width, percent):
    got = near_duplicates(docs, width, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert ordered(got) == ordered(near_groups(width, percent)[0])


def test_one_near_duplicate_stays(docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == near_groups(5, 80)[1]


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)} | {(100 + i, 100) for i in range(60)}


def test_repeated_passages(docs):
    length, seen, want = 400, Counter(), []
    texts = [(t or "").encode() for _, t, *_ in ROWS]
    for text in texts:
        seen.update(text[i:i + length] for i in range(len(text) - length + 1))
    for (doc_id, *_), text in zip(ROWS, texts):
        gone = np.zeros(len(text) + 1, dtype=int)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i] += 1
                gone[i + length] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want.append((doc_id, bytes(np.frombuffer(text, np.uint8)[~gone]), len(text), int(gone.sum()), spans))
    assert ordered(remove_repeats(docs).collect()) == ordered(want)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        next_ = [i]
        for j, y in enumerate(b, 1):
            next_.append(min(row[j] + 1, next_[-1] + 1, row[j - 1] + (x != y)))
        row = next_
    return row[-1]


def allowed(a, b):
    short = min(len(a), len(b))
    return 0 if short < 10 else 1 if short < 15 else max(2, min(20, short // 20))


def linked_classes(lines):
    """Each line's class by brute force, with the links between lines."""
    group, links = {line: line for line in lines}, []
    for a, b in combinations(lines, 2):
        if abs(len(a) - len(b)) <= allowed(a, b) and distance(a, b) <= allowed(a, b):
            links.append((a, b))
            old, new = group[a], group[b]
            group = {line: new if g == old else g for line, g in group.items()}
    return group, links


def line_ids(spark, lines):
    rows = spark.createDataFrame([(line,) for line in lines], "line string").selectExpr("line", "xxhash64(line) id").collect()
    return {r["line"]: r["id"] for r in rows}


def edited(rng, line, edits):
    """``line`` with some characters changed, removed or added."""
    for _ in range(edits):
        at, kind = rng.randrange(len(line)), rng.random()
        line = line[:at] + (rng.choice("xyz") if kind < 2 / 3 else "") + line[at + (kind > 1 / 3):]
    return line
