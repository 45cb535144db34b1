"""Bounded samples of labelled documents and scoring of whole tables by a fitted model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(folds: int) -> Column:
    """The fold of a row: crc32 of its doc_id as text, modulo ``folds``; null without doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out_fold: int, rows: int) -> DataFrame:
    """``doc_id``, ``text``, ``y``: up to ``rows`` labelled documents outside the held-out fold, chosen by a hash of the id."""
    usable = labels.where(F.col(label).isin(0, 1) & (id_fold(folds) != held_out_fold)).select("doc_id", F.col(label).alias("y"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def features_of(sample: DataFrame, features: Callable[[pd.Series], np.ndarray], n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a bounded sample, in a fixed order of rows."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch.doc_id, "y": batch.y, "x": list(features(batch.text))})

    rows = sample.mapInPandas(compute, "doc_id long, y int, x array<double>").toPandas()
    x = np.array(rows.x.tolist(), dtype=float).reshape(-1, n_features)
    order = np.lexsort([*x.T, rows.y.to_numpy(), rows.doc_id.to_numpy()])
    return x[order], rows.y.to_numpy(dtype=int)[order]


def scored(docs: DataFrame, features: Callable[[pd.Series], np.ndarray], score: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` of every row."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "score": score(features(batch.text))})

    return docs.select("doc_id", "text").mapInPandas(compute, "doc_id long, score double")
