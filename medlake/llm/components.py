"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.session import write_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two integer columns ``a`` and ``b``.  Returns ``node``,
    ``component`` for every node of a link between two different nodes.
    Links with a null end or from a node to itself are ignored.

    Large-star and small-star steps alternate: each hangs a node's neighbours on
    the smallest of them, so a chain shortens geometrically and no step makes
    more links than it got.  Every round is written to the checkpoint folder.
    """
    links = write_checkpoint(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _summary(links)
    while True:
        links = write_checkpoint(_small_star(_large_star(links)))
        before, state = state, _summary(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest).distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())


def alike_in_size(n_a: Column | str, n_b: Column | str, percent: int) -> Column:
    """Whether the smaller of two sizes is at least ``percent`` of the larger."""
    return F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent


def pairs_still_apart(labelled: DataFrame, percent: int, looks: Sequence[str] = (), possible: Column | None = None) -> DataFrame:
    """Pairs of a band whose members lie in different components so far, as ``a`` and ``b``.

    ``labelled`` has ``band``, ``member``, ``n_member`` (its size), ``most_shared``
    (how much of it any other member can have in common with it) and ``component``.

    One of any two such members is outside the band's largest component, so only
    those outside meet the band.  They do so only where what both can share is
    enough for a similarity of ``percent``; a member that shares too little even
    for the band's smallest partner meets nobody.  ``possible`` may rule out more
    pairs by the columns ``looks`` and ``n_member`` of one and ``<look>_a`` and
    ``n_a`` of the other.
    """
    sizes = labelled.groupBy("band", "component").agg(F.count("*").alias("n"), F.min("n_member").alias("least"))
    mixed = sizes.groupBy("band").agg(
        F.max(F.struct("n", "component")).getField("component").alias("largest"),
        F.count("*").alias("parts"), F.min("least").alias("least"),
    ).where("parts > 1")
    mixed = labelled.join(mixed, "band")

    def enough(shared: Column, n_a: str, n_b: str) -> Column:
        return shared * (100 + percent) >= (F.col(n_a) + F.col(n_b)) * percent

    outside = mixed.where((F.col("component") != F.col("largest")) & enough(F.col("most_shared"), "n_member", "least")).select(
        "band", F.col("member").alias("a"), F.col("component").alias("component_a"),
        F.col("n_member").alias("n_a"), F.col("most_shared").alias("most_a"),
        *[F.col(look).alias(f"{look}_a") for look in looks],
    )
    met = outside.join(mixed, "band").where(
        (F.col("component") != F.col("component_a")) & enough(F.least("most_a", "most_shared"), "n_a", "n_member")
        & (F.lit(True) if possible is None else possible)
    )
    return met.select(F.greatest("a", "member").alias("a"), F.least("a", "member").alias("b")).distinct()
