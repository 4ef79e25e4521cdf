"""License notices against a comparison of every block of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyspark.llm.license_texts import NOTICES, SHORT_FORMS, Notice, document_licenses, find_notices
from tests.llm.corpora import odd_corpus


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def corpus():
    """Invented texts around whole, changed and cut notices."""
    rng = random.Random(4)
    texts = [text for _, text, *_ in odd_corpus()]
    for notice in SHORT_FORMS + NOTICES:
        for changes in range(6):
            words = notice.text.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = rng.choice(["the", "x", "license", "of"])
            around = [" ".join(rng.choice(["the", "of", "license", "zug", "by"]) for _ in range(12)) for _ in "ab"]
            texts.append(f"{around[0]} {'-'.join(words)}\n{around[1]}")
    texts += ["CC-BY-NC, cc by nc. cc by", "nc", "under the", "MIT license", "under the mit licenseé", "CC BY\x00NC " * 3]
    return [(i, text, "x") for i, text in enumerate(texts)] + [(None, "cc by nc", None), (3, "cc by nc", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), "doc_id bigint, text string, matches string").repartition(3)


def test_every_matching_block_is_found(docs):
    notices = SHORT_FORMS + NOTICES + [Notice("odd", "the of the by license", 0.7)]
    got = {(r["doc_id"], r["n_words"]): r["matches"] for r in find_notices(docs, notices).collect()}
    for doc_id, text, _ in corpus():
        words = words_of(text)
        matches = got[doc_id, len(words)]
        for notice in notices:
            phrase = words_of(notice.text)
            blocks = [words[i:i + len(phrase)] for i in range(max(1, len(words) - len(phrase) + 1))]
            own = [m for m in matches if m["label"] == notice.label and m["verbatim"] == notice.verbatim]
            if notice.verbatim:
                assert sorted(m["start"] for m in own) == [i for i, block in enumerate(blocks) if block == phrase]
                continue
            share = max(len(set(block) & set(phrase)) for block in blocks) / len(set(phrase))
            if share >= notice.share:
                assert max(m["share"] for m in own) >= share - 1e-9
            for m in own:
                held = set(words[m["start"]:m["start"] + m["length"]])
                assert any(abs(len(held & set(words_of(n.text))) / len(set(words_of(n.text))) - m["share"]) < 1e-9
                           for n in notices if n.label == m["label"])


def test_document_licenses(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = Counter(tuple(r)[:6] for r in document_licenses(spark, str(tmp_path)).collect())
    want = Counter()
    for doc_id, text, _ in corpus():
        words = words_of(text)
        places = [(i, n.label) for n in SHORT_FORMS for i in range(len(words))
                  if words[i:i + len(n.text.split())] == n.text.split()]
        starts = [i for i, _ in places]
        want[doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
             ",".join(sorted({label for _, label in places}))] += 1
    assert got == want


def test_notices_add_labels_and_empty_tables_work(spark, tmp_path):
    rows = [(1, NOTICES[2].text), (2, "Released under the MIT License."), (3, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "a" / "documents.parquet"))
    got = {r["doc_id"]: (r["base_labels"], r["labels"], r["score"]) for r in document_licenses(spark, str(tmp_path / "a")).collect()}
    assert got == {1: ("", "bsd", 1.0), 2: ("mit", "mit", 1.0), 3: ("", "", 0.0)}
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "b" / "documents.parquet"))
    assert document_licenses(spark, str(tmp_path / "b")).count() == 0
