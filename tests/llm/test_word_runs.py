"""Periodic runs against a comparison of every period at every place."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm.word_runs import collapse_runs, squares_to_runs, summarise_runs
from tests.llm.corpora import odd_corpus


def all_runs(words, least=2):
    """Every maximal stretch by its smallest period, by brute force."""
    runs = {}
    for period in range(1, len(words) // least + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= least * period:
                    runs.setdefault((start, i), period)
                start = i - period + 1
    return sorted((start, end - start, period) for (start, end), period in runs.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_automaton_finds_every_run(letters):
    rng = random.Random(letters)
    for _ in range(150):
        words = [rng.randrange(letters) for _ in range(rng.randrange(40))]
        words += words[-rng.randint(1, 9):] * rng.randrange(5)
        got = sorted((start, end - start + 1, period) for (start, period), end in squares_to_runs(words).items())
        assert got == all_runs(words)


def corpus():
    rng = random.Random(11)
    texts = [text for _, text, *_ in odd_corpus()]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 5)):
            phrase = [rng.choice(["a", "b", "B", "été", "c,"]) for _ in range(rng.randint(1, 6))]
            parts += phrase * rng.choice([1, 1, 2, 3, 4, 5, 9]) + phrase[:rng.randint(0, 5)]
        texts.append(rng.choice([" ", "\n", "\t \x0b"]).join(parts))
    return [(i, text, "x") for i, text in enumerate(texts)] + [(None, "a " * 9, None), (3, "a " * 9, None), (4, "\x1c \x85 " * 8, None)]


def test_documents(spark):
    docs = spark.createDataFrame(corpus(), "doc_id bigint, text string, runs string").repartition(3)
    want, texts = Counter(), Counter()
    for doc_id, text, _ in corpus():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [r for r in all_runs(words, 4) if r[1] >= 6] if len(words) < 5000 else []
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        left = " ".join(w for w, k in zip(words, keep) if k)
        most = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        want[(doc_id, len(runs), *(most or (None,) * 3), 1000 * most[1] // most[2] if most else None,
              hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest())] += 1
        texts[doc_id, left] += 1
    assert Counter(map(tuple, summarise_runs(docs).collect())) == want
    assert Counter((r["doc_id"], r["text"]) for r in collapse_runs(docs).collect()) == texts
    assert summarise_runs(docs.limit(0)).count() == 0


def test_a_long_periodic_text(spark):
    phrase = [f"w{i}" for i in range(7_000)]
    docs = spark.createDataFrame([(1, " ".join(phrase * 5)), (2, "same " * 60_000)], "doc_id bigint, text string")
    got = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["text"]) for r in collapse_runs(docs).collect()}
    assert got == {1: ([(0, 35_000, 7_000)], " ".join(phrase)), 2: ([(0, 60_000, 1)], "same")}
