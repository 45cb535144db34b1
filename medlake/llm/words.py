"""Column expressions that cut text into words and hash runs of words, all inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Runs of characters that end a word: ASCII blanks, or everything in ASCII but letters and digits.
BLANKS = r"[\x20\x09-\x0D]+"
NON_ALPHANUMERICS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; letters outside ASCII stay as written."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column, separators: str = BLANKS) -> Column:
    """The words of a text; null and empty texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def run_hashes(word_list: Column, length: int) -> Column:
    """64-bit hashes of all runs of ``length`` consecutive words, in text order.

    A shorter, non-empty list counts as one run; an empty list has none.
    """

    def runs(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - length, F.lit(0))
        # get() is null past the end and the hash skips nulls, which gives the short list its one run
        each = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(length)]))
        return F.when(F.size(hashes) > 0, each).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(word_list, lambda word: F.xxhash64(word)), runs)
