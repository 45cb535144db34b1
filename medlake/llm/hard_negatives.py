"""Hard negatives for training embedding models: rows of another label that are almost as near as a positive.

Anchors are grouped into clusters of like direction.  For every cluster, each piece
of the table is sorted once by an upper bound on the inner product with any member:
the angle to the cluster's centre less the widest angle of a member.  All members
walk that shared list and each stops where the bound of the rest is below what it
still needs, so results are exact whatever the clusters look like.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlake.session import write_checkpoint

#: Anchors that the executors hold at once; of 1,000 components each they take 64 MB.
ANCHORS_AT_ONCE = 8192
#: Anchors from which the cluster centres are learned.
SAMPLED_ANCHORS = 4096
MOST_CLUSTERS = 64
#: Rows of the shared list that its members compare before they look at the bound again; doubles on the way.
FIRST_STEP = 256
NONE = np.iinfo("int64").min


@dataclass
class Cluster:
    """Anchors of like direction: their ids, labels, vectors and lengths, and the cone around them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    centre: np.ndarray
    width: float


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
    least_percent: int = 50, most_percent: int = 95, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels below it.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, all of one length; a
    component x counts as floor(scale * x).  Nearness is the inner product of these
    integers; equal products are in order of ``vec_id``.  A negative's product lies
    between ``least_percent`` and ``most_percent`` of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.  Rows with a null id, label, vector or
    component, or with an infinite component or NaN, take no part.  Of rows with one
    vec_id the one with the smallest label and vector counts.  Empty tables and
    anchors without positives or negatives give no rows; further columns are ignored.
    """
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    )
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    rows = usable.select("vec_id", is_anchor.alias("is_anchor"), F.struct("label", whole.alias("vector")).alias("row"))
    rows = write_checkpoint(rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")).select(
        "vec_id", "is_anchor", "row.*"
    ))
    anchors = rows.where("is_anchor").select("vec_id", "label", "vector")
    parts = math.ceil(anchors.count() / ANCHORS_AT_ONCE)
    centres = _centres(anchors)

    mined = []
    for part in range(parts):
        clusters = _clusters(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part), centres)
        near = _on_every_piece(rows, _nearest_of_same_label(clusters, n_positives), "anchor_id long, positive_id long, positive_score long")
        positives = write_checkpoint(_first(near, ["anchor_id"], "positive", n_positives))
        wanted = positives.toPandas()  # n_positives for each anchor of the part
        found = _on_every_piece(
            rows, _nearest_in_bands(clusters, wanted, n_negatives, least_percent, most_percent),
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
        )
        mined.append(write_checkpoint(_first(found, ["anchor_id", "positive_id", "positive_score"], "negative", n_negatives)))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not mined:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    return reduce(DataFrame.union, mined).select(columns)


def _first(found: DataFrame, keys: list[str], kind: str, n: int) -> DataFrame:
    """The ``n`` best of what the pieces of the table found for each key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _on_every_piece(rows: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Run ``search`` on batches of rows in order of id."""

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        needed: dict[int, np.ndarray] = {}  # what earlier batches of the task found spares work in later ones
        for batch in batches:
            if len(batch):
                batch = batch.sort_values("vec_id")
                yield from search(batch.vec_id.to_numpy(), batch.label.to_numpy(), _matrix(batch.vector), needed)

    return rows.select("vec_id", "label", "vector").mapInPandas(searched, schema)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Whole numbers as floats, which multiply fast, where no product can exceed what floats hold exactly."""
    matrix = np.stack(vectors.to_list()).astype("int64")
    return matrix.astype("float64") if _norms(matrix).max(initial=0) ** 2 < 2**52 else matrix


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix.astype("float64"), axis=1)


def _units(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(_norms(matrix), 1e-300)[:, None]


def _centres(anchors: DataFrame) -> np.ndarray:
    """Directions that a sample of anchors gathers around, by a few rounds of spherical k-means."""
    sample = anchors.orderBy(F.xxhash64("vec_id")).limit(SAMPLED_ANCHORS).toPandas()
    if not len(sample):
        return np.zeros((0, 0))
    units = _units(_matrix(sample.vector))
    centres = units[:: max(1, math.ceil(len(units) / min(MOST_CLUSTERS, math.ceil(len(units) / 16))))]
    for _ in range(8):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(_norms(sums)[:, None] > 0, _units(sums), centres)
    return centres


def _clusters(anchors: DataFrame, centres: np.ndarray) -> list[Cluster]:
    frame = anchors.toPandas()  # at most about ANCHORS_AT_ONCE rows
    if not len(frame):
        return []
    vectors = _matrix(frame.vector)
    closeness = _units(vectors) @ centres.T
    nearest = closeness.argmax(axis=1)
    clusters = []
    for number in np.unique(nearest):
        of = np.flatnonzero(nearest == number)
        width = float(np.arccos(np.clip(closeness[of, number].min(), -1, 1)))
        clusters.append(Cluster(
            frame.vec_id.to_numpy()[of], frame.label.to_numpy()[of], vectors[of], _norms(vectors[of]), centres[number], width
        ))
    return clusters


def _walk(cluster: Cluster, vectors: np.ndarray, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Products of a cluster's members with its shared list, for each member as far as it has to walk.

    ``needed`` is the least product of use to each member; the caller raises it
    between steps.  Yields numbers of members, numbers of rows, and their products.
    """
    norms = _norms(vectors)
    angles = np.arccos(np.clip(_units(vectors) @ cluster.centre, -1, 1))
    bounds = norms * (np.cos(np.maximum(angles - cluster.width, 0)) + 1e-7)  # room for rounding
    order = np.argsort(-bounds)
    start, step = 0, FIRST_STEP
    while start < len(order):
        walking = np.flatnonzero(cluster.norms * bounds[order[start]] >= needed)
        if not len(walking):
            return
        listed = order[start : start + step]
        yield walking, listed, np.rint(cluster.vectors[walking] @ vectors[listed].T).astype("int64")
        start, step = start + step, step * 2


def _nearest_of_same_label(clusters: list[Cluster], n: int) -> Callable:
    """Search for the ``n`` best other rows of each anchor's label."""

    def search(ids, labels, vectors, needed) -> Iterator[pd.DataFrame]:
        for number, cluster in enumerate(clusters):
            least = needed.setdefault(number, np.full(len(cluster.ids), -math.inf))
            best = np.full((len(cluster.ids), n), NONE)
            for walking, listed, products in _walk(cluster, vectors, least):
                # one number orders by product, then by id
                keys = products * len(ids) + (len(ids) - 1 - listed)
                other = (labels[listed] != cluster.labels[walking, None]) | (ids[listed] == cluster.ids[walking, None])
                keys[other] = NONE
                top = np.partition(np.hstack([best[walking], keys]), -n, axis=1)[:, -n:]
                best[walking] = top
                last = top.min(axis=1)
                least[walking] = np.maximum(least[walking], np.where(last == NONE, -math.inf, last // len(ids)))
            member, place = np.nonzero(best != NONE)
            keys = best[member, place]
            yield pd.DataFrame({
                "anchor_id": cluster.ids[member], "positive_id": ids[len(ids) - 1 - keys % len(ids)], "positive_score": keys // len(ids),
            })

    return search


def _nearest_in_bands(clusters: list[Cluster], positives: pd.DataFrame, n: int, least_percent: int, most_percent: int) -> Callable:
    """Search, below each anchor's positives, for the ``n`` best rows of other labels."""
    pairs = positives[["anchor_id", "positive_id", "positive_score"]].sort_values("anchor_id")
    bands = []
    for cluster in clusters:
        of = pairs[pairs.anchor_id.isin(cluster.ids)]
        member = pd.Series(np.arange(len(cluster.ids)), index=cluster.ids)[of.anchor_id].to_numpy()
        scores = of.positive_score.to_numpy()
        bands.append((of, member, -(-least_percent * scores // 100), most_percent * scores // 100))

    def search(ids, labels, vectors, needed) -> Iterator[pd.DataFrame]:
        for number, (cluster, (of, member, low, high)) in enumerate(zip(clusters, bands, strict=True)):
            if not len(of):
                continue
            # the least product of use to each band, and to each member over its bands
            useful = needed.setdefault(number, np.where(low <= high, low, math.inf).astype("float64"))
            least = np.full(len(cluster.ids), math.inf)
            np.minimum.at(least, member, useful)
            best = np.full((len(of), n), NONE)
            place = np.full(len(cluster.ids), -1)
            for walking, listed, products in _walk(cluster, vectors, least):
                place[:] = -1
                place[walking] = np.arange(len(walking))
                products[labels[listed] == cluster.labels[walking, None]] = NONE
                near = products >= least[walking, None]
                for band in np.flatnonzero((place[member] >= 0) & near.any(axis=1)[place[member]]):
                    row = products[place[member[band]]]
                    hit = np.flatnonzero((row >= useful[band]) & (row <= high[band]))
                    if len(hit):
                        keys = np.concatenate([best[band], row[hit] * len(ids) + (len(ids) - 1 - listed[hit])])
                        best[band] = np.partition(keys, -n)[-n:]
                        if best[band].min() != NONE:
                            useful[band] = max(useful[band], best[band].min() // len(ids))
                least[:] = math.inf
                np.minimum.at(least, member, useful)
            band, column = np.nonzero(best != NONE)
            keys = best[band, column]
            yield of.iloc[band].assign(negative_id=ids[len(ids) - 1 - keys % len(ids)], negative_score=keys // len(ids))

    return search
