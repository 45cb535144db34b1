"""Word runs that repeat themselves, such as a model's loops or pasted list items, found at every period.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that is at least three periods and 24 words long and that no neighbouring
word extends.  Periods are handled by octave.  For the periods from P to 2P - 1 a
document is cut into overlapping tiles around every P-th word, the boundary.  Each
tile is solved alone: two Z-functions that start at its boundary, one forwards and
one backwards, tell for every period of the octave how far words keep equal to
those one period later.  Tiles see only a piece of a long run, so the pieces are
shuffled by document and period and stitched where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.llm.words import let, words
from medlake.session import write_checkpoint

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Boundaries of the first octave are so many words apart; it holds all shorter periods.
FIRST_STEP = 8
#: Words that one comparison of hashes takes at once.
WORDS_AT_ONCE = 1 << 20
#: Runs and gaps between them that every executor can hold; they take about 50 bytes each.
BROADCAST_RUNS = 1_000_000


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text, and the text with only the first period of each.

    Returns one row per row of ``docs``: ``doc_id``, ``runs`` (array of ``start``,
    ``length``, ``period`` in words, by start and period) and ``text``, the words
    outside dropped parts joined by one space.  A word is dropped if any run holds
    it after that run's first period.  Null, empty and blank texts have no runs and
    an empty text; repeated rows and null doc_ids are rows like others; an empty
    table gives an empty one.  Further columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kept = write_checkpoint(_kept_parts(_runs(docs)))
    size = kept.agg(F.sum(F.size("runs") + F.size("gaps"))).first()[0] or 0
    # a small table spares shuffling the texts
    found = docs.join(
        F.broadcast(kept) if size <= BROADCAST_RUNS else kept,
        docs["doc_id"].eqNullSafe(kept["doc_id"]) & (docs["text_hash"] == kept["text_hash"]), "left",
    )

    all_words = words(docs["text"])

    def without_repeats(all_words):
        parts = F.transform("gaps", lambda gap: F.slice(all_words, gap["start"] + 1, gap["length"]))
        rest = F.slice(all_words, F.col("rest") + 1, F.size(all_words))
        return F.concat(F.flatten(parts), rest)

    return found.select(
        docs["doc_id"],
        F.coalesce("runs", F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")).alias("runs"),
        F.array_join(
            F.when(F.col("runs").isNull(), all_words).otherwise(let(all_words, without_repeats)), " "
        ).alias("text"),
    )


def _runs(docs: DataFrame) -> DataFrame:
    """Every run as ``doc_id``, ``text_hash``, ``start``, ``length``, ``period``; once for repeated rows."""
    hashed = docs.select("doc_id", "text_hash", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    schema = hashed.drop("words").schema.add("period", "long").add("start", "long").add("stop", "long")
    pieces = hashed.where(F.size("words") >= LEAST_WORDS).mapInArrow(_pieces_of_batches, schema).distinct()
    same = Window.partitionBy("doc_id", "text_hash", "period").orderBy("start", "stop")
    reached = F.max("stop").over(same.rowsBetween(Window.unboundedPreceding, -1))
    # pieces of one run overlap, and a differing word lies between two runs of one period
    numbered = pieces.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
    numbered = numbered.withColumn("number", F.sum("new").over(same.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("doc_id", "text_hash", "period", "number").agg(
        F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length")
    )
    return runs.where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_PERIODS * F.col("period")))


def _kept_parts(runs: DataFrame) -> DataFrame:
    """Per text its runs, the ``gaps`` between dropped parts and where the ``rest`` after the last begins."""
    runs = runs.withColumn("first", F.col("start") + F.col("period")).withColumn("end", F.col("start") + F.col("length"))
    before = Window.partitionBy("doc_id", "text_hash").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
    gap = F.struct(F.col("covered").cast("int").alias("start"), (F.col("first") - F.col("covered")).cast("int").alias("length"))
    return runs.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"),
        F.array_sort(F.collect_list(F.when(F.col("first") > F.col("covered"), gap))).alias("gaps"),
        F.max("end").cast("int").alias("rest"),
    ).select(
        "doc_id", "text_hash", "gaps", "rest",
        F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])).alias("runs"),
    )


def _pieces_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("words")
        offsets = lists.offsets.to_numpy().astype("int64")
        hashes = lists.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
        row, period, start, stop = pieces_of(hashes, offsets - offsets[0])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(row), batch.column("text_hash").take(row), period, start, stop],
            names=["doc_id", "text_hash", "period", "start", "stop"],
        )


def pieces_of(hashes: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """Pieces of possible runs in many texts, whose word hashes follow each other.

    Returns the text's number, the period, and the first and last-but-one position
    from which words equal those one period later, as four arrays.
    """
    found: list[tuple[int, int, int, int]] = []
    lengths = np.diff(offsets)
    windows = _window_hashes(hashes.view("uint64"))
    step = FIRST_STEP
    least, most = 1, FIRST_STEP
    while len(lengths) and lengths.max() >= max(LEAST_WORDS, LEAST_PERIODS * least):
        # a boundary counts where equal words go on for one step at least
        tiles = np.where(lengths >= max(LEAST_WORDS, LEAST_PERIODS * least), (lengths - step - least) // step + 1, 0)
        row = np.repeat(np.arange(len(lengths)), tiles)
        number = np.arange(len(row)) - np.repeat(np.cumsum(tiles) - tiles, tiles)
        boundary = offsets[row] + number * step
        for r, b in _with_equal_windows(windows, row, boundary, least, most):
            first, end = int(offsets[r]), int(offsets[r + 1])
            found.extend((r, q, start - first, stop - first) for q, start, stop in _solve(hashes, first, end, b, step, least, most))
        step = least = most
        most *= 2
    columns = np.array(found, dtype="int64").reshape(-1, 4)
    return [pa.array(columns[:, k]) for k in range(4)]


def _window_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of the eight words from each position on; words after the end count as 0."""
    windows = np.zeros(len(hashes), dtype="uint64")
    for k in range(FIRST_STEP):
        windows[: len(hashes) - k] += hashes[k:] * np.uint64(2 * 0x9E3779B97F4A7C15 * k + 1 & 2**64 - 1)
    return windows


def _with_equal_windows(windows, row, boundary, least, most) -> Iterator[tuple[int, int]]:
    """Tiles whose first eight words come again after a period of the octave; few texts have any."""
    at_once = max(1, WORDS_AT_ONCE // (most - least))
    for begin in range(0, len(row), at_once):
        some = boundary[begin : begin + at_once]
        later = windows[np.minimum(some[:, None] + np.arange(least, most), len(windows) - 1)]
        hit = np.flatnonzero((later == windows[some][:, None]).any(axis=1)) + begin
        yield from zip(row[hit].tolist(), boundary[hit].tolist())


def _solve(hashes, first, end, boundary, step, least, most) -> Iterator[tuple[int, int, int]]:
    """Periods of one tile with the positions around its boundary where words equal those one period later."""
    ahead = z_function(hashes[boundary : min(boundary + 2 * step + most, end)].tolist())
    behind = None
    for q in range(least, min(most, len(ahead))):
        forward = min(ahead[q], 2 * step)
        if forward < step or any(ahead[q // factor] >= q - q // factor for factor in _prime_factors(q)):
            continue  # too short for a run, or several shorter periods
        if behind is None:
            top = min(boundary + most, end)
            before = hashes[max(first, boundary - step) : boundary][::-1].tolist()
            stretch = hashes[max(first, boundary - step) : top][::-1].tolist()
            behind = z_function([*before, None, *stretch])[len(before) + 1 :]
        backward = behind[top - boundary - q]
        whole = forward < 2 * step and backward < step
        if not whole or forward + backward + q >= max(LEAST_WORDS, LEAST_PERIODS * q):
            yield q, boundary - backward, boundary + forward


def z_function(items: list) -> list[int]:
    """For each position, how many items from there on equal those from the start on; 0 at the start itself."""
    n = len(items)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and items[k] == items[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _prime_factors(number: int) -> tuple[int, ...]:
    factors, divisor = [], 2
    while divisor * divisor <= number:
        if number % divisor == 0:
            factors.append(divisor)
            while number % divisor == 0:
                number //= divisor
        divisor += 1
    return (*factors, number) if number > 1 else tuple(factors)
