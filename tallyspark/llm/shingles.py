"""Hashed word shingles of many texts at once, and their similarity sketches.

All functions work on one Arrow batch inside a task.  Words are the maximal
runs of characters other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyspark.llm.perfect_hash import mix

CHUNK_BYTES = 1_000_000
EMPTY = np.uint64(2**64 - 1)
BASE = 0x9E3779B97F4A7C17
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 99)


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of ``texts`` of about CHUNK_BYTES each, whole texts only."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES, side="right")))
        yield texts[start:end]
        start = end


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def lower_cased(texts: pa.Array) -> pa.Array:
    """``texts`` with A-Z in lower case and nulls as empty texts."""
    return pc.ascii_lower(own_buffers(texts))


def own_buffers(texts: pa.Array) -> pa.Array:
    """``texts`` with nulls as empty texts, in buffers of their own."""
    return pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), ""), pa.array([], pa.large_string())])


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of large strings without nulls, and where each text begins,
    with the end of the last."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start, end and 64-bit hash of every word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data) - 1))])
    return starts, ends, mix((total[ends] - total[starts]) * powers(pow(BASE, -1, 2**64), len(data))[starts], 1)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of lower-cased texts, and the number of
    words of each text."""
    data, bounds = bytes_of(texts)
    starts, _, hashes = find_words(data, bounds)
    return hashes, np.diff(np.searchsorted(starts, bounds))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    for chunk in chunks(lower_cased(texts)):
        words, counts = word_hashes(chunk)
        mixed = [mix(words, seed) for seed in range(2, width + 2)]
        joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for i in range(width):
            joined += mixed[i][i:i + len(joined)]
        joined = mix(joined, 0)
        start = 0
        for n in counts.tolist():
            if n >= width:
                yield np.unique(joined[start:start + n - width + 1])
            elif n:
                whole = sum(int(mixed[i][start + i]) for i in range(n)) + n
                yield mix(np.array([whole % 2**64], np.uint64), 0)
            else:
                yield np.zeros(0, np.uint64)
            start += n


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """Fast similarity sketches, one row of ``bins`` 16-bit values per set.

    In each of the first ``bins`` rounds every element goes to a hashed bin;
    in the next ``bins`` rounds, all elements go to the round's own bin, so
    every bin of a set with elements fills.  A bin keeps its smallest value of
    the first round that reached it.  Two sets agree in a bin with a
    probability equal to their Jaccard similarity.
    """
    filled = np.full(len(sets) * bins, EMPTY)
    owner = np.repeat(np.arange(len(sets)) * bins, [len(s) for s in sets])
    hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for turn in range(2 * bins):
        if not len(hashes):
            break
        h = mix(hashes, 1000 + turn)
        place = ((h >> np.uint64(40)) * np.uint64(bins) >> np.uint64(24)).astype(np.int64) if turn < bins else turn - bins
        value = np.uint64(turn << 40) | (h & np.uint64(2**40 - 1))
        np.minimum.at(filled, owner + place, value)
        open_ = np.repeat((filled.reshape(-1, bins) == EMPTY).any(axis=1), bins)[owner]
        hashes, owner = hashes[open_], owner[open_]
    return (mix(filled, 5) >> np.uint64(48)).astype("<u2").reshape(-1, bins)
