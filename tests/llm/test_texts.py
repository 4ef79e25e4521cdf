"""Quality rules and scores, page texts, mixing, packing and token files."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm.html_extract import extract_text, read_page
from tallyspark.llm.mixing import earliest_deadline_first, in_mixed_order, mix_sources, take_turns, with_slots
from tallyspark.llm.packing import pack, pack_classes, pack_in_order
from tallyspark.llm.quality_model import score_quality
from tallyspark.llm.quality_rules import apply_quality_rules, keep_clean_documents
from tallyspark.llm.storage import new_folder
from tallyspark.llm.token_files import TokenShard, read_token_files, write_token_files
from tallyspark.llm.tokens import TextEncoder, read_tokenizer
from tests.llm.corpora import SCHEMA, odd_corpus

ROWS = odd_corpus()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_quality_measures(docs):
    want = Counter()
    for doc_id, text, *_ in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        many = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want[doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed] += 1
    got = apply_quality_rules(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(tuple(r) for r in got.collect()) == want


def test_clean_documents_keep_columns_and_lose_bad_lines(spark):
    good = "This is a line of running text that says something.\n" * 1 + " ".join(f"word{i}" for i in range(40)) + "."
    rows = [(1, good + "\nClick here to subscribe", "x"), (2, "### $$$ %%% " * 20, "x"), (3, None, None)]
    kept = keep_clean_documents(spark.createDataFrame(rows, "doc_id bigint, text string, n_words string")).collect()
    assert [tuple(r) for r in kept] == [(1, good, "x")]


def test_scores_separate_labels_that_were_not_learnt(spark):
    rows = odd_corpus(3)[:80]
    made = [(i, t if i % 2 else " ".join(w + "###" for w in t.split())) for i, (_, t, *_) in enumerate(rows * 5)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 200)] + [(1, None), (None, 1)], "doc_id bigint, quality int")
    scores = score_quality(spark.createDataFrame([*made, (None, None)], "doc_id bigint, text string"), labels).collect()
    assert len(scores) == 401 and all(0 <= r["score"] <= 1 for r in scores)
    unseen = [(r["score"] >= 0.5) == r["doc_id"] % 2 for r in scores if r["doc_id"] is not None and r["doc_id"] >= 200]
    assert np.mean(unseen) > 0.95


PAGE = """<html><head><title>T{n}</title><script>var x = "</p>";</script></head><body><nav><a>Menu</a></nav>
<div class="ad">Buy</div><article><h1>Head&amp;line {n}</h1><span class=byline><p>Shared by all pages</p></span>
<p>First <b>bold</b>
 text {n}.<p>Second&nbsp;text {n}<!-- x --></p><div class="comments"><p>Nice!</p></div></article><footer>&copy;</footer></body></html>"""


def test_page_text(spark):
    rows = [(n, f"https://a.example/{n}", PAGE.format(n=n)) for n in range(6)]
    rows += [(7, "https://b.example/1", PAGE.format(n=7)), (8, None, None), (9, "", "<p>cut &amp <div cla")]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got[3] == "Head&line 3\nFirst bold text 3.\nSecond text 3"
    assert got[7] == "Head&line 7\nShared by all pages\nFirst bold text 7.\nSecond text 7"
    assert (got[8], got[9]) == ("", "cut &")


def test_unclosed_furniture_ends_with_its_article():
    assert read_page("<article><p>a</p><div class=ad>b<p>c</article><p>d")[2] == ["a"]


def test_sources_stay_within_one_block_of_their_share():
    shares = {"a": 500, "b": 333, "c": 150, "d": 17}
    slots = earliest_deadline_first(shares)
    assert sorted(x for own in slots.values() for x in own) == list(range(1000))
    for source, own in slots.items():
        taken = np.searchsorted(own, np.arange(1001))
        assert np.abs(taken - np.arange(1001) * shares[source] / 1000).max() < 1


def test_sources_keep_their_exact_weights_over_many_periods():
    weights = [1 / 3, 0.0004, *(0.01 + 0.0031 * i ** 1.3 for i in range(18))]
    slots = 60_000
    used, turns = [0] * len(weights), []
    for start in range(0, slots, 1_000):
        turns += take_turns([slots] * len(weights), weights, used, start, 1_000)
    for source, weight in enumerate(weights):
        taken = np.cumsum(np.array(turns) == source)
        assert np.abs(taken - np.arange(1, slots + 1) * weight / sum(weights)).max() < 1 + 1e-6


def test_a_source_that_runs_out_leaves_its_turns_to_the_others():
    turns = np.array(take_turns([100, 4_000, 2_000], [0.5, 0.3, 0.2], [0, 0, 0], 0, 6_100))
    assert np.bincount(turns).tolist() == [100, 4_000, 2_000]
    assert np.flatnonzero(turns == 0).max() < 202
    assert abs((turns[:3_100] == 1).sum() - 0.6 * 3_000) <= 1


def test_mixing_places_every_row_once(spark, docs):
    placed = mix_sources(docs, block_rows=2, period=20).collect()
    assert Counter(r["doc_id"] for r in placed) == Counter(r[0] for r in ROWS)
    assert max(Counter(r["slot"] for r in placed).values()) <= 2
    assert Counter(map(tuple, in_mixed_order(docs).collect())) == Counter(ROWS)
    with pytest.raises(ValueError):
        mix_sources(docs, weights={"src0": 1.0})
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def encoded():
    encoder = TextEncoder.of(read_tokenizer())
    return [(row[0], np.array(encoder.tokenizer.encode(row[1] or "", add_special_tokens=False).ids, "<u4")) for row in ROWS]


def test_packing(docs, encoded):
    rows = pack(docs, read_tokenizer()).collect()
    want = Counter()
    for doc_id, ids in encoded:
        ids = np.append(ids, np.uint32(1))
        want.update((doc_id, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes()), len(ids))
                    for at in range(0, len(ids), 2048))
    assert Counter(tuple(r)[:5] for r in rows) == want
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 2048


def test_packed_sequences_follow_the_source_weights(spark):
    rows = [(i, f"word{i} " * 60, "ab"[i % 2]) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    everything = Counter(tuple(r)[:5] for r in pack(docs, read_tokenizer()).collect())
    for heavy, weights in (0, {"a": 9.0, "b": 1.0}), (1, {"a": 1.0, "b": 9.0}):
        packed = pack_in_order(with_slots(docs, weights), read_tokenizer(), "slot", range_slots=10).collect()
        assert Counter(tuple(r)[:5] for r in packed) == everything
        ends = Counter()
        for row in packed:
            ends[row["sequence_id"]] += row["length"]
        assert sorted(ends) == list(range(len(ends))) and max(ends.values()) <= 2048
        early = [r["doc_id"] % 2 == heavy for r in packed if r["sequence_id"] < len(ends) // 4]
        assert 0.8 < np.mean(early) < 1


def test_packed_classes_use_up_the_histogram():
    histogram = np.random.default_rng(2).integers(0, 500, 128)
    left, waste = histogram.copy(), 0
    for combo, times in pack_classes(histogram):
        np.subtract.at(left, np.array(combo) - 1, times)
        waste += times * (128 - sum(combo))
    assert not left.any() and waste < 0.05 * (histogram * np.arange(1, 129)).sum()


def test_token_files(spark, docs, encoded):
    shards = write_token_files(docs, read_tokenizer(), new_folder(spark, "test-ids"), shard_rows=30)
    rows = sorted(read_token_files(shards).collect(), key=lambda r: r["start"])
    want = Counter((doc_id, len(ids) + 1, zlib.crc32(np.append(ids, np.uint32(2)).tobytes())) for doc_id, ids in encoded)
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows) == want
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]
    ids = [r["doc_id"] for r in rows if r["doc_id"] is not None]
    assert ids == sorted(ids)
    shard = TokenShard(shards.orderBy("first_key").first()["path"])
    assert shard.record(10**12) is None
    assert read_token_files(write_token_files(docs.limit(0), read_tokenizer(), new_folder(spark, "none"))).count() == 0


def test_encoder_equals_the_tokenizer_on_odd_words():
    encoder = TextEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    import pyarrow as pa
    texts = ["don't a'll it's.'s", "İstanbul ß ﬁ", "a\x00b \x1c", "<|endoftext|> hi", "x  !!?? a--b", "", None, "日本 12"]
    ids, bounds = encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, bounds, bounds[1:]):
        assert ids[start:end].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
