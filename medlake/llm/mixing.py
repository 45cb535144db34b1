"""Mixing the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlake.llm.words import words
from medlake.session import write_checkpoint

#: Documents per block of the two-level prefix sum; one task orders one block at a time.
BLOCK_ROWS = 100_000
MOST_COPIES = 3
#: Random starts drawn for each source; the one whose words come nearest its target is used.
STARTS = 32


def mixed_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often a mix takes each document, so that sources reach their target share.

    A document's size is its number of words.  Sources, ordered by code point
    with null last, weigh 1, 2, 3, 1, 2, 3, ... and share the total size of the
    corpus by weight.  No source gets more than three times its size; what
    exceeds that goes to the others by weight.

    Within a source every document has the same expected number of copies, at
    most three.  Documents are put in order of size, their expected copies are
    summed up from a random start, and a document is taken once for every whole
    number its own share crosses.  Small and large documents are so taken in
    proportion, and the words taken come near the target.

    Returns ``doc_id``, ``text_hash``, ``source``, ``size``, ``source_size``,
    ``target`` (of the source) and ``copies``, one row per row of ``docs``.  The
    same rows and seed give the same result.  Null and empty texts have size 0
    and are taken like others of their source (a source of size 0 is not taken).
    An empty table gives an empty result.
    """
    sized = write_checkpoint(docs.select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), F.xxhash64("text").alias("text_hash")
    ))
    targets = write_checkpoint(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    return _systematic(sized, targets, seed)


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns."""
    taken = mixed_copies(docs, seed).groupBy("doc_id", "source", "text_hash").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows")
    )
    number = "_".join(["copy", *docs.columns])  # a name that no column has
    same = (
        F.col("d.doc_id").eqNullSafe(F.col("t.doc_id"))
        & F.col("d.source").eqNullSafe(F.col("t.source"))
        & (F.xxhash64("d.text") == F.col("t.text_hash"))
    )
    each = F.ceil(F.col("t.copies") / F.col("t.rows"))  # rows that are repeated share their copies, rounded up
    return (
        docs.alias("d").join(taken.where("copies > 0").alias("t"), same)
        .select("d.*", F.explode(F.array_repeat(F.lit(0), each.cast("int"))).alias(number))
        .drop(number)
    )


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to ``source``, ``source_size``: one row per source, so a small table.

    Sharing by weight and resharing what exceeds a limit settles at one level of
    words per unit of weight, at which sources are either at their limit or at
    level x weight.  With sources in order of limit per weight, the level that
    remains after filling those before rises until the first source that stays
    below its limit and falls after it, so the settled level is the highest.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(float(MOST_COPIES))
    weighed = sources.select("source", "source_size", (1 + (F.row_number().over(in_order) - 1) % 3).alias("weight"), limit.alias("most"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(onwards))
    return levels.select(
        "source", "source_size", F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def _systematic(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    # documents of like size (steps of 2**(1/8)), spread over blocks of bounded size
    in_class = sized.withColumn("size_class", F.floor(F.log2(F.col("size") + 1.0) * 8).cast("int"))
    per_class = in_class.groupBy("source", "size_class").agg(F.count("*").alias("n"))
    per_class = per_class.withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS))
    tie_break = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    blocked = _with(in_class, per_class.select("source", "size_class", "blocks"), "source", "size_class").withColumn(
        "block", F.pmod(tie_break, F.col("blocks")).cast("long")
    ).drop("blocks")
    blocked = write_checkpoint(blocked)

    blocks = blocked.groupBy("source", "size_class", "block").agg(F.count("*").alias("n"))
    along = Window.partitionBy("source").orderBy("size_class", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("rows_before", F.coalesce(F.sum("n").over(along), F.lit(0)))
    placed = _with(blocked, starts.drop("n"), "source", "size_class", "block")
    inside = Window.partitionBy("source", "size_class", "block").orderBy(tie_break, "doc_id", "text_hash")
    placed = _with(placed.withColumn("position", F.col("rows_before") + F.row_number().over(inside)), targets, "source")

    placed = write_checkpoint(placed)

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def copies(start: Column) -> Column:
        return (F.floor(expected * F.col("position") + start) - F.floor(expected * (F.col("position") - 1) + start)).cast("int")

    def drawn(k: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "source"), F.lit(2**20)) / 2.0**20

    miss = lambda k: F.abs(F.sum(copies(drawn(k)) * F.col("size")) - F.first("target"))
    nearest = placed.groupBy("source").agg(
        F.array_min(F.array(*[F.struct(miss(k).alias("miss"), F.first(drawn(k)).alias("start")) for k in range(STARTS)]))
        .getField("start").alias("start")
    )
    return _with(placed, nearest, "source").select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", copies(F.col("start")).alias("copies")
    )


def _with(rows: DataFrame, small: DataFrame, *keys: str) -> DataFrame:
    """Add the columns of ``small`` by keys that may be null."""
    same: Column = F.lit(True)
    for key in keys:
        same = same & F.col(f"r.{key}").eqNullSafe(F.col(f"s.{key}"))
    added = [F.col(f"s.{name}") for name in small.columns if name not in keys]
    return rows.alias("r").join(small.alias("s"), same).select("r.*", *added)
