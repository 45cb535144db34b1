"""Removing lines that repeat, exactly or with small edits, across and within documents."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.llm.components import alike_in_size, connected_components, pairs_still_apart
from medlake.llm.sized import counted
from medlake.session import write_checkpoint

#: Lines of fewer words are compared for equality only.
LEAST_WORDS = 5
SIMILAR_PERCENT = 80
#: Lines of up to so many words are looked up by pairs of rare words, as one rare word may be missing.
SHORT_LINE = 20
#: The most frequent words, whose counts are remembered to tell rare words from common ones.
COUNTED_WORDS = 200_000
#: Lines, and words of lines, whose keys are computed together.
LINES_AT_ONCE = 1 << 13
WORDS_AT_ONCE = 1 << 17

#: Scripts without blanks between words, of which every letter counts as a word.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_HAS_UNSPACED = regex.compile(_UNSPACED)
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_SINGLE_LETTERS = regex.compile(rf"(?V1)[{_UNSPACED}&&\p{{L}}]\p{{M}}*|[\p{{L}}--{_UNSPACED}][[\p{{L}}\p{{M}}]--{_UNSPACED}]*")
#: Keeps the letters of Latin-1 and turns all else into blanks.
_LATIN_LETTERS = bytes(i if _LETTERS.match(chr(i)) else 32 for i in range(256))


def _words(text: str) -> list[str]:
    lowered = text.lower()
    try:
        return lowered.encode("latin-1").translate(_LATIN_LETTERS).decode("latin-1").split()
    except UnicodeEncodeError:
        return (_SINGLE_LETTERS if _HAS_UNSPACED.search(text) else _LETTERS).findall(lowered)


def _hashes(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Keep one occurrence of each group of equal or nearly equal lines.

    Lines are compared in lower case with single blanks and without digits and
    punctuation.  Two are linked if their edit similarity (1 - words edited /
    words of the longer) is at least 0.8; groups are what links connect.  The
    occurrence with the smallest doc_id, then the first in the text, stays.
    Lines of fewer than five words are linked only if they are equal, and lines
    without letters always stay.  In scripts without blanks between words, such as
    Chinese or Thai, every letter counts as a word.

    Returns ``doc_id``, ``text``, ``n_lines`` and ``n_dropped``, one row per row of
    ``docs``.  Null stays null; an empty text is one empty line.  Rows without
    doc_id are returned as they are.  Rows equal in id and text keep the same
    lines.  Other columns are ignored.

    Similar lines have four fifths of their words in common, so they share one of
    the rarest fifth and one more (two of the rarest fifth and two more).  Only
    lines that share such words are compared, which loses no link.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    parity = [f"p{i}" for i in range(4)]
    usable = docs.where("doc_id IS NOT NULL AND text <> ''")
    lines = write_checkpoint(usable.mapInArrow(
        _line_keys(_word_counts(usable)),
        "doc_id long, text_hash long, position int, member long, n_member int, bands array<long>, " + ", ".join(f"{p} long" for p in parity),
    ))
    place = F.struct("doc_id", "text_hash", "position")
    unique = write_checkpoint(lines.groupBy("member").agg(
        F.min(place).alias("first"), F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("n_member", "bands", *parity)]
    ))
    members = unique.select("member", F.explode("bands").alias("band"))
    smallest = members.groupBy("band").agg(F.min("member").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    shared = write_checkpoint(members.join(smallest, "band"))
    looks = unique.select("member", "n_member", *parity)

    first_pairs = shared.where("member <> pivot").select(F.col("member").alias("a"), F.col("pivot").alias("b")).distinct()
    first_pairs = write_checkpoint(
        first_pairs.join(looks.alias("x"), F.col("a") == F.col("x.member")).join(looks.alias("y"), F.col("b") == F.col("y.member"))
        .where(_may_be_similar("x.n_member", "y.n_member", [(f"x.{p}", f"y.{p}") for p in parity])).select("a", "b")
    )
    links = write_checkpoint(_confirmed(first_pairs, docs, unique))
    found = connected_components(links).withColumnRenamed("node", "member")
    labelled = shared.where("n > 2").select("band", "member").join(looks, "member").join(found, "member", "left").select(
        "band", "member", "n_member", F.col("n_member").alias("most_shared"), F.coalesce("component", "member").alias("component"), *parity
    )
    possible = _may_be_similar("n_a", "n_member", [(f"{p}_a", p) for p in parity])
    more = _confirmed(write_checkpoint(pairs_still_apart(write_checkpoint(labelled), SIMILAR_PERCENT, parity, possible)), docs, unique)
    groups = connected_components(links.union(more)).withColumnRenamed("node", "member")

    grouped = unique.join(groups, "member", "left").select("member", "first", "n", F.coalesce("component", "member").alias("component"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    repeated = grouped.join(kept.drop("n"), "component").select("member", "kept")
    dropped = lines.join(repeated, "member").where(place != F.col("kept")).groupBy("doc_id", "text_hash").agg(
        F.collect_set("position").alias("dropped")
    )
    split = F.split("text", "\n")
    rest = F.array_join(F.filter(split, lambda line, i: ~F.array_contains("dropped", i)), "\n")
    return docs.join(dropped, ["doc_id", "text_hash"], "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )


def _word_counts(docs: DataFrame) -> dict[str, int]:
    """How often the most frequent words occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word for text in batch.column("text").to_pylist() for line in text.split("\n") for word in _words(line)]
            found = pa.array(words, pa.string()).value_counts()
            yield pa.RecordBatch.from_arrays(found.flatten(), names=["word", "n"])

    found = docs.select("text").mapInArrow(count, "word string, n long")
    sums = found.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    return {row.word: row.n for row in sums.orderBy(F.desc("n"), "word").limit(COUNTED_WORDS).collect()}


def _line_keys(counts: dict[str, int]):
    """A function from documents to a row for every line with letters.

    A row has a hash of the whole line, the bands under which similar lines
    meet, and for 256 classes of words whether the line has an odd number of each.
    """

    known, count = _hashes(list(counts)), np.array([*counts.values(), 0], dtype="uint64")
    order = np.argsort(known)
    known, count = known[order], count[np.append(order, len(order))]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for position, line in enumerate(text.split("\n")):
                    own = _words(line)
                    if not own:
                        continue
                    digest = hashlib.blake2b(" ".join(own).encode("utf-8", "replace"), digest_size=8).digest()
                    lines.append((row, position, int.from_bytes(digest, "big", signed=True), len(own)))
                    if len(own) >= LEAST_WORDS:
                        found.extend(own)
                    if len(lines) >= LINES_AT_ONCE or len(found) >= WORDS_AT_ONCE:
                        yield keyed(batch, lines, found)
                        lines, found = [], []
            if lines:
                yield keyed(batch, lines, found)

    def keyed(batch: pa.RecordBatch, lines: list[tuple], found: list[str]) -> pa.RecordBatch:
        row, position, member, n_member = np.array(lines, dtype="int64").T
        bands, parity = _bands(_codes(_hashes(found), known, count), np.where(n_member >= LEAST_WORDS, n_member, 0))
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").take(pa.array(row)), "text_hash": batch.column("text_hash").take(pa.array(row)),
            "position": position.astype("int32"), "member": member, "n_member": n_member.astype("int32"), "bands": bands,
            **{f"p{i}": parity[:, i] for i in range(4)},
        })

    return keys


def _codes(hashes: np.ndarray, known: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Numbers below 2**63 that are smaller for rarer words: the count, then 40 bits of the hash.

    ``known`` has the sorted hashes of frequent words and ``count`` how often they occur, then a 0 for all others.
    """
    place = np.searchsorted(known, hashes)
    place[np.append(known, 0)[place] != hashes] = len(known)
    return np.minimum(count[place], 2**23 - 1) << np.uint64(40) | hashes >> np.uint64(24)


def _bands(codes: np.ndarray, sizes: np.ndarray) -> tuple[pa.ListArray, np.ndarray]:
    """The bands of each line and the parity of its word classes, from the codes of its words.

    The words of all lines follow each other; ``sizes`` tells how many each line has.
    """
    first = np.cumsum(sizes) - sizes
    line = np.repeat(np.arange(len(sizes)), sizes)
    codes = codes[np.lexsort((codes, line))]  # rarest first
    place = np.arange(len(codes))
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (line[1:] != line[:-1])
    # the second occurrence of a word is a word of its own, and so on
    occurrence = (place - np.maximum.accumulate(np.where(new, place, 0))).astype("uint64")
    codes ^= occurrence * np.uint64(0x9E3779B97F) & np.uint64(2**40 - 1)
    odd = np.bincount(line * 256 + (codes & np.uint64(255)).astype("int64"), minlength=256 * len(sizes)) & 1
    parity = np.packbits(odd.astype("uint8"), bitorder="little").view("<i8").reshape(-1, 4)

    rarest = np.where(sizes > 0, sizes * (100 - SIMILAR_PERCENT) // 100 + 2, 0)
    may_be_long = sizes * 100 // SIMILAR_PERCENT > SHORT_LINE  # it may be similar to a line that is not short
    alone = may_be_long[line] & (place - first[line] < rarest[line] - 1)
    owners, bands = [line[alone]], [codes[alone]]
    short = np.where(sizes <= SHORT_LINE, rarest, 0)
    for a, b in combinations(range(short.max(initial=0)), 2):
        of = np.flatnonzero(short > b)
        owners.append(of)
        bands.append(codes[first[of] + a] * np.uint64(0x9E3779B97F4A7C15) + codes[first[of] + b] * np.uint64(0xC2B2AE3D27D4EB4F))
    owner = np.concatenate(owners)
    offsets = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(sizes)))].astype("int32")
    return pa.ListArray.from_arrays(offsets, np.concatenate(bands)[np.argsort(owner, kind="stable")].view("int64")), parity


def _may_be_similar(n_a: str, n_b: str, parities: list[tuple[str, str]]) -> Column:
    """Whether lines of so many words, which differ at least in the classes of unequal parity, can have enough words in common."""
    differ = sum((F.bit_count(F.col(a).bitwiseXOR(F.col(b))) for a, b in parities), F.lit(0))
    return differ * 100 <= (F.col(n_a) + F.col(n_b)) * 100 - F.greatest(n_a, n_b) * (2 * SIMILAR_PERCENT)


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``member`` and ``line``: lines given by their first occurrence, each word written as one character."""
    places = write_checkpoint(wanted.select("member", "first.*"))
    holders = docs.join(counted(places.select("doc_id", "text_hash")), ["doc_id", "text_hash"], "left_semi").distinct()
    all_lines = holders.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("position", "line"))

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # words share a character once in a million pairs
            found = [_words(line) for line in batch.line]
            characters = (_hashes([word for line in found for word in line]) % 0xF0000 + 0x10000).astype("<u4")
            ends = np.cumsum([len(line) for line in found])
            batch["line"] = [part.tobytes().decode("utf-32-le") for part in np.split(characters, ends[:-1])]
            yield batch

    return all_lines.join(places, ["doc_id", "text_hash", "position"]).select("member", "line").mapInPandas(
        shorten, "member long, line string"
    )


def _confirmed(pairs: DataFrame, docs: DataFrame, unique: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose lines are similar enough."""
    texts = write_checkpoint(_texts(docs, unique.join(pairs.select(F.explode(F.array("a", "b")).alias("member")).distinct(), "member", "left_semi")))
    longer = F.greatest(F.length("line_a"), F.length("line_b"))
    similar = F.levenshtein("line_a", "line_b") * 100 <= longer * (100 - SIMILAR_PERCENT)
    for power in range(18, 3, -1):  # counting no more edits than could matter keeps long lines cheap
        edits = F.levenshtein("line_a", "line_b", 2**power * (100 - SIMILAR_PERCENT) // 100)
        similar = F.when(longer <= 2**power, F.coalesce(F.nullif(edits, F.lit(-1)) * 100 <= longer * (100 - SIMILAR_PERCENT), F.lit(False))).otherwise(similar)
    return (
        pairs.join(texts.select(F.col("member").alias("a"), F.col("line").alias("line_a")), "a")
        .join(texts.select(F.col("member").alias("b"), F.col("line").alias("line_b")), "b")
        .where(alike_in_size(F.length("line_a"), F.length("line_b"), SIMILAR_PERCENT)).where(similar)
        .select("a", "b").distinct()
    )
