"""Periodic runs of words: phrases repeated over and over, and their removal.

A run is a stretch of words with a smallest period q (words q apart are the
same) that no neighbouring word extends.  Runs are found with a suffix
automaton.  Appending a word gives the path from the new prefix to the root
of the automaton's link tree the colour "last seen here".  The path's old
colours tell where its words were last seen: a stretch of at least p words
last seen p words earlier is a square, and squares of one period that begin
at one place make up a run.

A link-cut tree holds the link tree, one preferred path for each colour, so
that a word meets few of them however long its path is.

Only stretches that can hold a run enter the automaton: in a run, every three
words in a row stand in the text several times.

Words are the maximal runs of characters other than ASCII white space.
Defined results: a null text has no words, no runs, and the empty text left;
rows that repeat are answered one by one; only the id and the text are read,
whatever else the table holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.perfect_hash import mix
from tallyspark.llm.shingles import bytes_of, chunks, find_words, own_buffers

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Each state's link and longest length, and the state of each prefix."""
    moves, links, lengths, ends = [{}], [-1], [0], []
    last = 0
    for word in words:
        state = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and word not in moves[at]:
            moves[at][word] = state
            at = links[at]
        if at < 0:
            links.append(0)
        else:
            old = moves[at][word]
            if lengths[at] + 1 == lengths[old]:
                links.append(old)
            else:
                copy = state + 1
                links.append(copy)
                moves.append(moves[old].copy())
                lengths.append(lengths[at] + 1)
                links.append(links[old])
                links[old] = copy
                while at >= 0 and moves[at].get(word) == old:
                    moves[at][word] = copy
                    at = links[at]
        ends.append(state)
        last = state
    return links, lengths, ends


class LinkTree:
    """The automaton's link tree as a link-cut tree: preferred paths, each a
    splay tree ordered by depth, whose states were last seen at one word.

    ``seen`` holds that word at the root of each splay tree.  State 0, the
    root of the link tree, stands for "none".
    """

    def __init__(self, links: list[int]):
        self.above = links
        self.left, self.right, self.seen = [0] * len(links), [0] * len(links), [-1] * len(links)

    def _splay(self, state: int) -> None:
        """Make ``state`` the root of its splay tree."""
        above, left, right = self.above, self.left, self.right
        while (up := above[state]) and (left[up] == state or right[up] == state):
            top = above[up]
            inner = top and (left[top] == up or right[top] == up)
            if inner:
                self._rotate(up if (left[top] == up) == (left[up] == state) else state)
            self._rotate(state)

    def _rotate(self, state: int) -> None:
        above, left, right, seen = self.above, self.left, self.right, self.seen
        up = above[state]
        top = above[up]
        if left[up] == state:
            left[up], right[state], moved = right[state], up, right[state]
        else:
            right[up], left[state], moved = left[state], up, left[state]
        if moved:
            above[moved] = up
        above[up], above[state] = state, top
        if left[top] == up:
            left[top] = state
        elif right[top] == up:
            right[top] = state
        else:
            seen[state] = seen[up]

    def access(self, state: int, word: int) -> list[tuple[int, int]]:
        """Mark the path from ``state`` to the root as seen at ``word``; the
        deepest state of each part of it, with the word it was last seen at."""
        parts, deeper, at = [], 0, state
        while at:
            self._splay(at)
            parts.append((at, self.seen[at]))
            if self.right[at]:
                self.seen[self.right[at]] = self.seen[at]
            self.right[at] = deeper
            deeper, at = at, self.above[at]
        self._splay(state)
        self.seen[state] = word
        return parts


def squares_to_runs(words: list[int]) -> dict[tuple[int, int], int]:
    """The last word of every run of two periods or more, by (start, period)."""
    links, lengths, ends = suffix_automaton(words)
    tree = LinkTree(links)
    runs: dict[tuple[int, int], int] = {}
    for end, state in enumerate(ends):
        nearest = end + 1
        for deepest, before in tree.access(state, end):
            period = end - before
            if before >= 0 and period < nearest and period <= lengths[deepest]:
                nearest = period
                runs[end - lengths[deepest] - period + 1, period] = end
    return runs


def repeating_stretches(words: np.ndarray, bounds: np.ndarray, times: int) -> list[tuple[int, int]]:
    """The stretches in which every three words in a row stand at least
    ``times`` times in their text, as (first word, word after the last)."""
    if len(words) < 3:
        return []
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    triples = mix(mix(mix(words[:-2], 1) + words[1:-1], 2) + words[2:], 3) + mix(text[:-2].astype(np.uint64), 4)
    _, which, counts = np.unique(triples, return_inverse=True, return_counts=True)
    often = (counts[which] >= times) & (text[:-2] == text[2:])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], often, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), (edges[1::2] + 2).tolist()))


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int, min_periods: int) -> dict[int, list[tuple]]:
    """The runs (start, length, period) of each text that has any, in order."""
    times = min((max(min_words, min_periods * q) - 2) // q for q in range(1, min_words + 3))
    out: dict[int, list[tuple]] = {}
    for first, after in repeating_stretches(words, bounds, times):
        if after - first < min_words:
            continue
        text = int(np.searchsorted(bounds, first, side="right")) - 1
        _, ids = np.unique(words[first:after], return_inverse=True)
        for (start, period), end in squares_to_runs(ids.tolist()).items():
            if end - start + 1 >= max(min_words, min_periods * period):
                out.setdefault(text, []).append((start + first - int(bounds[text]), end - start + 1, period))
    return {text: sorted(runs, key=lambda run: (run[0], run[2])) for text, runs in out.items()}


def without_repeats(words: list[bytes], runs: list[tuple]) -> list[bytes]:
    """``words`` without those that a run holds after its first period."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def collapse_runs(docs: DataFrame, min_words: int = 6, min_periods: int = 4) -> DataFrame:
    """``doc_id, runs, text`` for every row of ``docs`` (doc_id, text).

    ``runs`` lists the runs of at least ``min_words`` words (three or more)
    and ``min_periods`` periods (two or more), by first word and period.
    ``text`` holds the words left when each run keeps its first period only,
    with one space between them.
    """
    if min_words < 3 or min_periods < 2:
        raise ValueError("runs hold at least three words and two periods")
    fields = ("start", "length", "period")
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in fields]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in chunks(own_buffers(batch.column(1))):
                data, bounds = bytes_of(texts)
                starts, _, words = find_words(data, bounds)
                found = find_runs(words, np.searchsorted(starts, bounds), min_words, min_periods)
                left = [text.as_buffer().to_pybytes().split() for text in texts]
                for text, runs in found.items():
                    left[text] = without_repeats(left[text], runs)
                runs = [[dict(zip(fields, run)) for run in found.get(text, ())] for text in range(len(texts))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array(runs, kind),
                     pa.array(map(b" ".join, left), pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])
                done += len(texts)

    id_kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {id_kind}, runs array<{RUN}>, text string")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """How repetitive each document is: its runs, the one with the most
    periods (then the first, then the shortest period), and digests of all
    runs and of the text left without repeats."""
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    found = collapse_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("most.start")).alias("start"), "most.length",
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
