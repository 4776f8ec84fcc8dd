"""Column expressions over words and lines, shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def whole_text(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def document_key(id_col: str = "doc_id", text: str = "text") -> Column:
    """The id of a document; without one, a number from its text, above the usual ids."""
    by_text = F.shiftrightunsigned(F.xxhash64(text), 1).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col(id_col).cast("long"), by_text)


def words_of(text: Column) -> Column:
    """The words of a text. Splitting at one plain character is much faster than at a pattern."""
    for white in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(white), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, other letters as they are. Pure ASCII text takes the fast way."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def repeated_window_words(words: Column, width: int = 5) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more in ``words``.

    Windows are compared by hash. Only texts that hold a repeat are sorted to find where.
    """
    def windows(h):
        starts = F.when(F.size(h) >= width, F.sequence(F.lit(0), F.size(h) - width)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(width))))

    def covered(w):
        pairs = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = let(pairs, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False))), lambda x: x["i"])))
        return let(twice, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(width), F.coalesce(F.get(p, k + 1) - x, F.lit(width)))),
            F.lit(0), lambda a, x: a + x))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(hashes, windows), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word are equal to an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
