"""Text helpers: byte decoding and the two word tokenisers.

A word character is an ASCII letter, an ASCII digit or the underscore, so
``don't`` gives ``don`` and ``t`` and ``café`` gives ``caf``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: ASCII letters, ASCII digits and underscore.
WORD_RUN = "[A-Za-z0-9_]+"
NON_WORD_RUN = "[^A-Za-z0-9_]+"


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid byte sequence
    with one U+FFFD; never fails on bad bytes."""
    return F.make_valid_utf8(raw.cast("string"))


def ascii_lower(s: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as is."""
    return F.translate(s, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def stripped(s: Column) -> Column:
    """``s`` without white space of any kind at its start and end."""
    return F.regexp_replace(s, r"^\s+|\s+\z", "")


def word_tokens(line: Column) -> Column:
    """Array of the lower-cased maximal word-character runs of ``line``."""
    return F.transform(F.regexp_extract_all(line, F.lit(WORD_RUN), 0),
                       ascii_lower)


def legacy_split_tokens(line: Column) -> Column:
    """Tokens as a regex split on non-word runs that drops trailing empty
    fields: a line made only of separators gives none, an empty line gives
    one empty token, and a leading separator gives a leading empty token."""
    only_separators = line.rlike("^" + NON_WORD_RUN + "$")
    trimmed = F.regexp_replace(line, NON_WORD_RUN + "$", "")
    tokens = F.transform(F.split(trimmed, NON_WORD_RUN), ascii_lower)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(tokens)
