"""Near-duplicate documents: b-bit MinHash signatures, banded candidates, links confirmed on full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlake.llm.components import alike_in_size, connected_components
from medlake.llm.sized import counted
from medlake.llm.words import ascii_lower, run_hashes, words
from medlake.session import write_checkpoint

#: Minima per signature, dealt out to bands.  Two sets of similarity 0.8 share no
#: band once in 100,000 times, (1 - 0.8**8) ** 64; two of similarity 0.4, such as
#: documents that quote the same passage, share one in 4 % of cases.
BANDS, ROWS = 64, 8
MINIMA = BANDS * ROWS
#: Low bits kept of each minimum, and how many minima fill one 64-bit word.
KEPT_BITS, PER_WORD = 2, 32
#: Estimates only drop pairs that lie at least five standard errors below the
#: threshold (0.02 each, up to 0.04 for sets of a few shingles).
ESTIMATE_MARGIN = 0.2
#: Shingles hashed at once, which fit a core's cache; a longer document goes alone.
SHINGLES_AT_ONCE = 100_000

def near_duplicates(docs: DataFrame, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest doc_id reachable over links) and ``kept`` (true for that document),
    one row per row of ``docs``.

    * Words end at ASCII blanks and only A-Z is lower-cased.  A text with fewer
      words than a shingle is one shingle; null and empty texts have an empty
      set and link with nothing.
    * Rows that repeat a doc_id are one document: what any of them links to, all
      do.  Rows without doc_id stand alone (``component_id`` null, ``kept`` true).
    * Other columns of ``docs`` are ignored, whatever their names.

    Documents with equal sets are first reduced to one representative.  In every
    band the members meet the smallest one only, its pivot.  Members still apart
    after that meet only where they differ from the pivot in the same shingles,
    which similar ones must.  So no link is lost, and near copies that were edited
    in different places are not compared with each other.
    """
    docs = docs.select("doc_id", "text")
    signed = write_checkpoint(_signatures(docs, shingle_words))
    linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    set_key = ["n_shingles", "set_hash", "set_hash_2"]
    groups = linkable.groupBy(*set_key).agg(F.min("doc_id").alias("representative"), F.count("*").alias("n"))
    groups = write_checkpoint(groups)
    same_set = linkable.select("doc_id", *set_key).join(groups.where("n > 1"), set_key)
    same_set = write_checkpoint(same_set.where("doc_id <> representative").select(F.col("doc_id").alias("a"), F.col("representative").alias("b")))
    unique = linkable.join(groups.select(F.col("representative").alias("doc_id")), "doc_id", "left_semi")

    members = unique.select(F.col("doc_id").alias("member"), F.explode("bands").alias("band"))
    smallest = members.groupBy("band").agg(F.min("member").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    shared = write_checkpoint(members.join(smallest, "band").distinct())
    involved = counted(shared.select(F.col("member").alias("doc_id")))
    sets = docs.join(involved, "doc_id", "left_semi").select("doc_id", _shingles(F.col("text"), shingle_words).alias("s"))
    sets = write_checkpoint(sets)
    packed = write_checkpoint(unique.join(involved, "doc_id", "left_semi").select("doc_id", "n_shingles", "packed"))

    first_pairs = shared.where("member <> pivot").select(F.col("member").alias("a"), F.col("pivot").alias("b")).distinct()
    links = write_checkpoint(_confirmed(first_pairs, packed, sets, percent))
    apart = _pairs_still_apart(shared.where("n > 2").select("pivot", "member").distinct(), connected_components(links), sets, percent)
    more = _confirmed(apart, packed, sets, percent)

    components = connected_components(links.union(more).union(same_set))
    return (
        signed.select("doc_id", "n_shingles")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_shingles").cast("long").alias("n_shingles"),
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns."""
    dropped = near_duplicates(docs, shingle_words, percent).where("NOT kept").select("doc_id")
    return docs.join(counted(dropped), "doc_id", "left_anti").select(*docs.columns)


def _shingles(text: Column, shingle_words: int) -> Column:
    return F.array_distinct(run_hashes(words(ascii_lower(text)), shingle_words))


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, two hashes of the whole set, packed low bits and band keys of each document."""
    shingles = docs.select("doc_id", _shingles(F.col("text"), shingle_words).alias("shingles"))
    return shingles.mapInArrow(
        _signed, "doc_id long, n_shingles int, set_hash long, set_hash_2 long, packed array<long>, bands array<long>"
    )


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(8)  # the same numbers in every task
    factors = random.integers(0, 2**63, MINIMA, np.uint64) * 2 + 1
    of_row, of_band = random.integers(0, 2**63, ROWS, np.uint64) * 2 + 1, random.integers(0, 2**63, BANDS, np.uint64)
    shifts = np.arange(0, 64, KEPT_BITS, dtype=np.uint64)

    for batch in batches:
        lists = batch.column("shingles")
        ends = lists.offsets.to_numpy().astype(np.int64)
        hashes = lists.values.to_numpy().view(np.uint64)
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + SHINGLES_AT_ONCE, "right")) - 1)
            sizes = np.diff(ends[first : last + 1])
            filled = sizes > 0
            starts = (ends[first:last] - ends[first])[filled]
            own = hashes[ends[first] : ends[last]]
            minima = np.zeros((last - first, MINIMA), np.uint64)
            sums = np.zeros((2, last - first), np.uint64)
            if len(starts):
                for j, factor in enumerate(factors):
                    minima[filled, j] = np.minimum.reduceat(own * factor, starts)
                sums[0, filled] = np.add.reduceat(own, starts)
                sums[1, filled] = np.add.reduceat((own ^ (own >> np.uint64(32))) * factors[0], starts)
            low = (minima & np.uint64(2**KEPT_BITS - 1)).reshape(-1, MINIMA // PER_WORD, PER_WORD)
            packed = np.bitwise_or.reduce(low << shifts, axis=2)
            bands = (minima.reshape(-1, BANDS, ROWS) * of_row).sum(axis=2, dtype=np.uint64) ^ of_band
            column = lambda values: pa.array(values.view(np.int64))
            fixed = lambda values: pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), column(np.ascontiguousarray(values).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), pa.array(sizes.astype(np.int32)), column(sums[0]), column(sums[1]), fixed(packed), fixed(bands)],
                ["doc_id", "n_shingles", "set_hash", "set_hash_2", "packed", "bands"],
            )
            first = last


def _pairs_still_apart(met: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that met the same pivot, lie in different components so far and may still be similar.

    Two sets are similar if they differ in at most (100 - percent) / (100 + percent)
    of their summed sizes.  At least one of a pair is not similar to the pivot, so
    it differs from it in more than that.  The pair can then be similar only if
    many of the shingles in which each differs from the pivot are the same.  Those
    are sorted, rare ones first, and the first one in common must come early
    enough in both lists to leave room for as many as are needed.
    """
    of = lambda node: components.select(F.col("node").alias(node), F.col("component").alias(f"{node}_component"))
    placed = met.where("member <> pivot").join(of("member"), "member", "left").join(of("pivot"), "pivot", "left").select(
        "pivot", "member", F.coalesce("member_component", "member").alias("component"),
        (F.coalesce("member_component", "member") != F.coalesce("pivot_component", "pivot")).alias("apart"),
    )
    placed = write_checkpoint(placed)
    mixed = placed.groupBy("pivot").agg(F.bool_or("apart").alias("any"), F.count("*").alias("n")).where("any AND n > 1").select("pivot")
    # rows that repeat a doc_id may have different sets: each set of a member counts, and any one of the pivot's serves
    own = sets.select(F.col("doc_id").alias("member"), "s", F.xxhash64("s").alias("version")).dropDuplicates(["member", "version"])
    pivots = sets.join(mixed.withColumnRenamed("pivot", "doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    differing = F.array_union(F.array_except("s", "s_pivot"), F.array_except("s_pivot", "s"))
    lists = (
        placed.join(pivots.select(F.col("doc_id").alias("pivot"), F.col("s").alias("s_pivot")), "pivot").join(own, "member")
        .select("pivot", "member", "version", "component", "apart", F.size("s").alias("n"), F.size("s_pivot").alias("n_pivot"), differing.alias("d"))
    )
    each = write_checkpoint(lists.select("*", F.size("d").alias("n_d"), F.explode("d").alias("shingle")).drop("d"))
    found = each.groupBy("pivot", "shingle").agg(F.count("*").alias("times"), F.bool_or("apart").alias("any"))
    rare_first = Window.partitionBy("pivot", "member", "version").orderBy("times", "shingle")
    ranked = each.join(found, ["pivot", "shingle"]).withColumn("left", F.col("n_d") - F.row_number().over(rare_first) + 1)

    whole, part = 100 + percent, 100 - percent
    # the fewest shingles in common that any partner may need: one apart from the pivot, or one in its component
    least = F.when(F.col("apart"), F.col("n_d") * whole - (F.col("n") + F.col("n_pivot")) * part).otherwise(
        F.col("n_d") * whole - (F.col("n") - F.col("n_pivot")) * part
    )
    early = write_checkpoint(ranked.where((F.col("left") * 2 * whole >= least) & (F.col("times") > 1) & F.col("any")).select(
        "pivot", "shingle", "member", "component", "apart", "n", "n_d", "left"
    ))
    needed = (F.col("a.n_d") + F.col("b.n_d")) * whole - (F.col("a.n") + F.col("b.n")) * part
    pairs = early.where("apart").alias("a").join(early.alias("b"), ["pivot", "shingle"]).where(
        (F.col("a.component") != F.col("b.component")) & (~F.col("b.apart") | (F.col("a.member") > F.col("b.member")))
        & (F.least("a.left", "b.left") * 2 * whole >= needed) & alike_in_size("a.n", "b.n", percent)
    )
    return write_checkpoint(pairs.select(F.greatest("a.member", "b.member").alias("a"), F.least("a.member", "b.member").alias("b")).distinct())


def _confirmed(pairs: DataFrame, packed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets reach the threshold."""
    of = lambda side: packed.select(
        F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("packed").alias(f"packed_{side}")
    )
    differing = F.aggregate(
        F.zip_with("packed_a", "packed_b", lambda x, y: x.bitwiseXOR(y)), F.lit(0),
        lambda acc, x: acc + F.bit_count(
            x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        ),
    )
    chance = 2.0**-KEPT_BITS  # different minima agree in their low bits this often
    estimate = (1 - differing / MINIMA - chance) / (1 - chance)
    likely = (
        pairs.join(of("a"), "a").join(of("b"), "b").where(alike_in_size("n_a", "n_b", percent))
        .where(estimate >= percent / 100 - ESTIMATE_MARGIN)
        .select("a", "b")
    )
    shared = F.size(F.array_intersect("s_a", "s_b"))
    return (
        likely.join(sets.select(F.col("doc_id").alias("a"), F.col("s").alias("s_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("s").alias("s_b")), "b")
        .where(shared * 100 >= (F.size("s_a") + F.size("s_b") - shared) * percent)
        .select("a", "b").distinct()
    )
