"""Small corpora made up for the tests, with odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


def odd_corpus(seed: int = 7) -> list[tuple]:
    """Invented texts with copies, near copies, shared passages, nulls,
    empty, blank and very long texts, and repeated rows and ids."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    for i in range(20):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    passage = prose(rng, 120)
    texts += [prose(rng, 30) + passage + prose(rng, 30) for _ in range(4)]
    texts += texts[:8] + [texts[0].upper(), "", " \n\t", "word", "two words", prose(rng, 20_000), "é" * 900, "Line.\n" * 50]
    rows = [(i, t, "en", f"src{0 if i % 3 else i % 7}", len(t)) for i, t in enumerate(texts)]
    return [*rows, rows[5], (5, "another text with the same id", None, None, None), (None, None, None, None, None),
            (None, "a text without an id", "en", "src1", 20)]
