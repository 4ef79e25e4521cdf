"""License notices in texts, by an exact set-similarity join.

A block is any stretch of a text as long as the notice; it matches when it
holds the notice's share of its distinct words.  The join finds every such
block without comparing all of them.  Words are put in order of their
frequency over all documents, rarest first:

* prefix: a matching block must hold one of the notice's few rarest words,
  so only places around those are looked at;
* length: the words of the notice near that place must be enough;
* position: with that word as the rarest one shared, only the commoner words
  of the notice count towards the share.

What is left is compared in full.  A verbatim notice matches where its words
stand one after another, and every such place is returned; of blocks of one
other notice that overlap, the best is returned.

Words are runs of digits, letters and all characters beyond ASCII, with A-Z
in lower case.  Defined results: a null text counts as empty and matches
nothing; rows that repeat are answered one by one; only the id and the text
are read, whatever else the table holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.shingles import bytes_of, chunks, find_words, own_buffers
from tallyspark.llm.storage import documents


@dataclass(frozen=True)
class Notice:
    """A license notice: its label, its words, and the share of its distinct
    words that a block must hold."""

    label: str
    text: str
    share: float = 0.8
    verbatim: bool = False


SHORT_FORMS = [
    Notice("mit", "under the mit license", 1, True),
    Notice("apache-2", "apache license version 2", 1, True),
    Notice("cc-by-nc", "cc by nc", 1, True),
]
# The opening sentences of widely used licenses and their usual notices.
NOTICES = [
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to deal in the Software without restriction"),
    Notice("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                       "License at http://www.apache.org/licenses/LICENSE-2.0"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted"),
    Notice("gpl", "licensed under the GNU General Public License, version 3"),
    Notice("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation"),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain"),
    Notice("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    Notice("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", 0.95),
]

# Each byte as it counts in words: separators as a space, A-Z as a-z.
WORD_BYTES = np.full(256, 32, np.uint8)
for first, last in b"09", b"az", bytes([0x80, 0xFF]):
    WORD_BYTES[first:last + 1] = np.arange(first, last + 1)
WORD_BYTES[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)

MATCH = "struct<label:string,verbatim:boolean,start:bigint,length:int,share:double>"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and the number of the word that begins each
    text, with the number of words at the end."""
    data, bounds = bytes_of(texts)
    starts, _, hashes = find_words(WORD_BYTES[data], bounds)
    return hashes, np.searchsorted(starts, bounds)


def _places(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in the sorted vocabulary; -1 if nowhere."""
    at = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


def count_words(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` occurs in all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for texts in chunks(own_buffers(batch.column(0))):
                found = _places(vocabulary, word_hashes(texts)[0])
                total += np.bincount(found[found >= 0], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "n"])

    out = np.zeros(len(vocabulary), np.int64)
    for word, n in docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect():
        out[word] = n
    return out


class NoticeJoin:
    """Notices whose words are ordered by frequency, ready to meet texts."""

    def __init__(self, notices: list[Notice], vocabulary: np.ndarray, counts: np.ndarray):
        self.vocabulary, self.notices = vocabulary, []
        for notice in notices:
            words = _places(vocabulary, word_hashes(own_buffers(pa.array([notice.text])))[0])
            ordered = sorted(set(words.tolist()), key=lambda w: (counts[w], w))
            rank = np.full(len(vocabulary), -1)
            rank[ordered] = np.arange(len(ordered))
            need = max(1, math.ceil(notice.share * len(ordered) - 1e-9))
            self.notices.append((notice, words, rank, len(ordered), need))

    @staticmethod
    def _verbatim(words: np.ndarray, rarest: np.ndarray, phrase: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Starts of the places where ``phrase`` stands word by word."""
        starts = rarest - int(np.argmax(phrase == words[rarest[0]])) if len(rarest) else rarest
        inside = np.searchsorted(ends, starts, side="right") == np.searchsorted(ends, starts + len(phrase) - 1, side="right")
        starts = starts[inside & (starts >= 0) & (starts + len(phrase) <= len(words))]
        return starts[(words[starts[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)]

    @staticmethod
    def _best_block(places: list[int], ranks: list[int], rarest: int, width: int) -> tuple[int, int, int]:
        """The most distinct words in a block around ``rarest``, with the
        block's first word and length."""
        best, first, last = 0, 0, 0
        for i, start in enumerate(places):
            if start > rarest:
                break
            block = [j for j in range(i, len(places)) if places[j] < start + width]
            shared = len({ranks[j] for j in block})
            if shared > best:
                best, first, last = shared, start, places[block[-1]]
        return best, first, last - first + 1

    def find(self, texts: pa.Array) -> tuple[np.ndarray, list[tuple]]:
        """The number of words of each text, and all matches as (text,
        notice's label, verbatim, first word, words, share)."""
        hashes, bounds = word_hashes(texts)
        words = _places(self.vocabulary, hashes)
        known = np.flatnonzero(words >= 0)
        out = []
        for notice, phrase, rank, size, need in self.notices:
            ranks = rank[words[known]]
            here, ranks = known[ranks >= 0], ranks[ranks >= 0]
            blocks = []
            for rarest in range(size - need + 1):
                later, middle = here[ranks >= rarest], here[ranks == rarest]
                text = np.searchsorted(bounds, middle, side="right")
                low, high = np.maximum(middle - len(phrase) + 1, bounds[text - 1]), np.minimum(middle + len(phrase), bounds[text])
                enough = np.searchsorted(later, high) - np.searchsorted(later, low) >= need
                if notice.verbatim:
                    blocks = [(start, len(phrase), size) for start in
                              self._verbatim(words, middle[enough], phrase, bounds[1:]).tolist()]
                    break
                around = [middle[enough], np.searchsorted(here, low[enough]), np.searchsorted(here, high[enough])]
                for at, a, b in zip(*(x.tolist() for x in around)):
                    shared, start, length = self._best_block(here[a:b].tolist(), ranks[a:b].tolist(), at, len(phrase))
                    if shared >= need:
                        blocks.append((start, length, shared))
            end = -1
            for start, length, shared in sorted(blocks):
                text = int(np.searchsorted(bounds, start, side="right")) - 1
                match = (text, notice.label, notice.verbatim, start - int(bounds[text]), length, shared / size)
                if notice.verbatim or start >= end:
                    out.append(match)
                elif match[5] > out[-1][5]:
                    out[-1] = match
                else:
                    continue
                end = start + length
        return np.diff(bounds), out


def find_notices(docs: DataFrame, notices: list[Notice]) -> DataFrame:
    """``doc_id, n_words, matches`` for every row of ``docs`` (doc_id, text).

    A match names the notice's label, whether it is verbatim, its first word
    (from 0), its length in words and the share of the notice's words found.
    """
    vocabulary = np.unique(word_hashes(own_buffers(pa.array([notice.text for notice in notices], pa.string())))[0])
    if not len(vocabulary):
        raise ValueError("the notices hold no words")
    join = NoticeJoin(notices, vocabulary, count_words(docs, vocabulary))
    fields = ("label", "verbatim", "start", "length", "share")
    kinds = pa.list_(pa.struct(list(zip(fields, (pa.string(), pa.bool_(), pa.int64(), pa.int32(), pa.float64())))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in chunks(own_buffers(batch.column(1))):
                counts, found = join.find(texts)
                matches = [[] for _ in range(len(texts))]
                for text, *match in found:
                    matches[text].append(dict(zip(fields, match)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array(counts, pa.int64()), pa.array(matches, kinds)],
                    ["doc_id", "n_words", "matches"])
                done += len(texts)

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, n_words bigint, matches array<{MATCH}>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    found = find_notices(documents(spark, data_dir), SHORT_FORMS + NOTICES)
    short = F.filter("matches", lambda m: m["verbatim"])
    starts = F.transform(short, lambda m: m["start"])
    best = F.array_max(F.transform("matches", lambda m: m["share"]))
    return found.select(
        "doc_id", "n_words", F.size(short).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(short).alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"))
