"""Fast tokenising of many texts inside one task.

Tokenizers that drop white space treat every word alone, so each distinct
word is encoded once and remembered by its 64-bit hash.  Other tokenizers encode whole texts.
"""

from __future__ import annotations

import os
import re
import string

import numpy as np
import pyarrow as pa

from tallyspark.llm.shingles import bytes_of, find_words, own_buffers

WORD_TOKENIZER = "word_bpe_49k.json"
MEMO_WORDS = 1_500_000  # about 30 MB
# Punctuation that always forms its own token run after a word.
TAIL = string.punctuation.replace("'", "").replace("<", "").replace("|", "").replace(">", "").encode()
PLAIN = re.compile(r"[a-zà-öø-ÿ]+")

_ENCODERS: dict[int, TextEncoder] = {}


def read_tokenizer(path: str | None = None) -> str:
    """The definition in ``path``, by default the word tokenizer in the
    folder that the environment variable TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts to ids, without adding special tokens."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.dtype = np.dtype("<u2") if self.size <= 1 << 16 else np.dtype("<u4")
        self.ends = np.zeros(self.size, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.by_word = self._ids("ab \n cd, ef") == [i for w in ("ab", "cd,", "ef") for i in self._ids(w)]
        self.tails: dict[bytes, bytes] = {}
        self.forget()
        # The same merges for words that need no normalising.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    @classmethod
    def of(cls, definition: str) -> TextEncoder:
        """The encoder of this worker process for ``definition``."""
        key = hash(definition)
        if key not in _ENCODERS:
            _ENCODERS[key] = cls(definition)
        return _ENCODERS[key]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _bytes(self, ids) -> bytes:
        return np.asarray(ids, dtype=self.dtype).tobytes()

    def forget(self) -> None:
        """Empty the memo: sorted word hashes, and each word's place and
        number of ids in ``ids``."""
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, self.dtype)
        self.places, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.tails.clear()

    def _plain(self, words: list[str]) -> dict[str, bytes]:
        """Encode words of small Latin letters all at once; every word's
        last token carries the end mark."""
        found = self.merges.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.asarray(found.ids, dtype=self.dtype)
        ends = (np.flatnonzero(self.ends[ids]) + 1) * self.dtype.itemsize
        if len(ends) != len(words):
            raise ValueError("a word does not end in one end mark")
        data, ends = ids.tobytes(), ends.tolist()
        return {word: data[start:end] for word, start, end in zip(words, [0, *ends], ends)}

    def _words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word: a plain word, perhaps with punctuation after
        it, from its parts, and any other word as it stands."""
        cores = [w.rstrip(TAIL) for w in words]
        texts = [c.decode(errors="replace").lower() for c in cores]
        plain, out = self._plain([t for t in set(texts) if PLAIN.fullmatch(t)]), []
        for word, core, text in zip(words, cores, texts):
            ids = plain.get(text)
            if ids is None:
                ids = self._bytes(self._ids(word.decode(errors="replace")))
            elif len(core) < len(word):
                tail = word[len(core):]
                if tail not in self.tails:
                    self.tails[tail] = self._bytes(self._ids(tail.decode()))
                ids += self.tails[tail]
            out.append(ids)
        return out

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add words with new, sorted hashes to the memo."""
        found = self._words(words)
        sizes = np.array([len(x) for x in found], dtype=np.int32) // self.dtype.itemsize
        at = np.searchsorted(self.known, hashes)
        self.places = np.insert(self.places, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), dtype=self.dtype)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row (null counts as empty), and the
        position where each text begins, with the end of the last."""
        texts = own_buffers(texts)
        if not self.by_word:
            found = [self._bytes(x.ids) for x in
                     self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            sizes = np.array([0, *map(len, found)], dtype=np.int64) // self.dtype.itemsize
            return np.frombuffer(b"".join(found), dtype=self.dtype), np.cumsum(sizes)
        data, bounds = bytes_of(texts)
        starts, ends, hashes = find_words(data, bounds)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > MEMO_WORDS:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct
        new |= at == len(self.known)
        if new.any():
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        slots = np.searchsorted(self.known, distinct)[which]
        sizes = self.sizes[slots].astype(np.int64)
        after = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(after[-1]) + np.repeat(self.places[slots] - after[:-1], sizes)
        return self.ids[places], after[np.searchsorted(starts, bounds)]
