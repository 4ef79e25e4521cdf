"""Minimal perfect hashing of distinct 64-bit keys in numpy.

Keys are placed level by level: at each level a key whose slot no other key
hits stays there, and the rest move to the next, smaller level.  Counting the
taken slots before a key's own gives every key its own number in 0..n-1.
Looking up a key that was never added gives some number or -1, so callers
store a fingerprint or the full key at that number and compare.
"""

from __future__ import annotations

import io

import numpy as np

SPREAD = 2.0
MAX_LEVELS = 64


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A bijective 64-bit mixing function, one per seed."""
    h = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class PerfectHash:
    """Maps each of n distinct keys to its own number in 0..n-1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        taken = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.ranks = [base + np.cumsum(level, dtype=np.int64) - 1
                      for base, level in zip(taken, levels)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("keys of a perfect hash must be distinct")
            slots = (mix(keys, len(levels)) % np.uint64(int(SPREAD * len(keys)) + 1)).astype(np.int64)
            alone = np.bincount(slots, minlength=int(SPREAD * len(keys)) + 1) == 1
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(levels)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 where no level has it."""
        found = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for seed, (level, ranks) in enumerate(zip(self.levels, self.ranks)):
            slots = (mix(keys[open_], seed) % np.uint64(len(level))).astype(np.int64)
            hit = level[slots]
            found[open_[hit]] = ranks[slots[hit]]
            open_ = open_[~hit]
        return found

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, sizes=np.array([len(level) for level in self.levels], dtype=np.int64),
                 bits=np.packbits(np.concatenate(self.levels)) if self.levels else np.zeros(0, np.uint8))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        stored = np.load(io.BytesIO(data))
        ends = np.cumsum(stored["sizes"])
        bits = np.unpackbits(stored["bits"]).astype(bool)
        return cls([bits[end - size:end] for size, end in zip(stored["sizes"], ends)])
