"""Finding benchmark passages in training documents and taking them out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.llm.sized import counted
from medlake.llm.words import NON_ALPHANUMERICS, ascii_lower, let, run_hashes, words
from medlake.session import write_checkpoint

#: Benchmark windows sent to every executor at once (about 100 bytes each); the
#: documents are read again for every further block of so many.
BLOCK_WINDOWS = 250_000
#: Words of a text that are searched together; a longer text is cut into pieces, which overlap by a window.
PIECE_WORDS = 500


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Mark the words of each document that repeat a window of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Words are runs of letters and digits (every character outside
    ASCII counts as a letter), A-Z lower-cased.  A window is ``window_words``
    consecutive words of an item; a shorter item is one window.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``hit_starts``
    (array of struct<start, length>: windows that occur, counted in words from 0),
    ``n_hit`` (words inside any of them) and ``items`` (ids of the items with
    such windows, as sorted strings).

    * Null and empty texts have no words and no hits; an empty benchmark hits nothing.
    * Rows equal in id and text get the same result each; a null doc_id is kept.
    * Items without id hit like others but are not listed.  Other columns are ignored.
    """
    windows = write_checkpoint(_benchmark_windows(benchmark, window_words))
    lengths = [row.length for row in windows.select("length").distinct().collect()]  # window_words of them at most
    counted = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    hits = _hits(counted, windows, lengths)
    per_document = hits.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("hit_starts"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    totals = counted.select(
        "doc_id", "text_hash", F.size(_words(F.col("text"))).cast("long").alias("n_words")
    ).alias("d")
    joined = totals.join(
        per_document.alias("h"),
        F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_hash") == F.col("h.text_hash")), "left",
    )
    return joined.select(
        "d.doc_id", "n_words",
        F.coalesce("hit_starts", F.array().cast("array<struct<start:int,length:int>>")).alias("hit_starts"),
        F.coalesce(_covered(F.col("hit_starts")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The documents that repeat no benchmark window, with all their columns.

    Documents without doc_id cannot be told apart afterwards and stay.
    """
    found = contamination(docs, benchmark, window_words).where("n_hit > 0").select("doc_id")
    return docs.join(counted(found), "doc_id", "left_anti").select(*docs.columns)


def _words(text: Column) -> Column:
    return words(ascii_lower(text), NON_ALPHANUMERICS)


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """``hash``, ``length``, ``window`` (its words joined by blanks) and ``item_id``, each once."""
    items = benchmark.select("item_id", _words(F.col("text")).alias("w")).where(F.size("w") > 0)
    items = items.withColumn("length", F.least(F.size("w"), F.lit(window_words)))
    return (
        items.select("item_id", "w", "length", F.posexplode(run_hashes(F.col("w"), window_words)).alias("start", "hash"))
        .select("hash", "length", F.concat_ws(" ", F.slice("w", F.col("start") + 1, F.col("length"))).alias("window"), "item_id")
        .distinct()
    )


def _hits(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Occurrences of benchmark windows: ``doc_id``, ``text_hash``, ``start``, ``length``, ``item_id``."""
    passages = write_checkpoint(windows.select("hash", "length", "window").distinct())
    blocks = max(1, -(-passages.count() // BLOCK_WINDOWS))
    longest = max(lengths, default=1)

    def pieces(w: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.greatest(F.size(w) - 1, F.lit(0)), F.lit(PIECE_WORDS))
        return F.transform(offsets, lambda at: F.struct(at.alias("at"), F.slice(w, at + 1, PIECE_WORDS + longest - 1).alias("w")))

    split = docs.select("doc_id", "text_hash", F.explode(let(_words(F.col("text")), pieces)).alias("piece")).select("doc_id", "text_hash", "piece.*")
    def runs_of(length: int) -> Column:
        return F.transform(run_hashes(F.col("w"), length), lambda h, i: F.struct(i.alias("i"), F.lit(length).alias("n"), h.alias("hash")))

    runs = split.select("*", F.explode(F.concat(*map(runs_of, lengths or [1]))).alias("run")).select("doc_id", "text_hash", "at", "w", "run.*")
    # a hash only proposes, the words decide; written as no plain equality, which would be
    # computed for every run of words instead of those whose hash is known
    written = F.array_join(F.slice("w", F.col("i") + 1, F.col("n")), " ")
    same_words = F.startswith("window", written) & F.startswith(written, F.col("window"))
    found = []
    for block in range(blocks):
        known = passages.where(F.pmod("hash", F.lit(blocks)) == block).withColumnRenamed("hash", "known")
        hit = runs.join(F.broadcast(known), (F.col("hash") == F.col("known")) & (F.col("n") == F.col("length")) & same_words)
        found.append(hit.select("doc_id", "text_hash", (F.col("at") + F.col("i")).alias("start"), "length", "window"))
    # one passage may stand in any number of items, so these are not sent along
    return reduce(DataFrame.union, found).join(windows.select("length", "window", "item_id"), ["length", "window"])


def _covered(spans: Column) -> Column:
    """Number of words inside any of the spans, which are sorted by start."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (acc["n"] + end - F.greatest(acc["end"], span["start"])).alias("n"))

    return F.aggregate(spans, state, add, lambda acc: acc["n"])
