"""Text quality by an additive model over the look of a text: characters, words, repetition and lines."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.boosting import AdditiveModel
from medlake.llm.labelled import features_of, id_fold, labelled_sample, scored
from medlake.llm.sized import counted

#: Labelled documents that a model is fitted on at most.
TRAINING_ROWS = 20_000
FOLDS, HELD_OUT_FOLD = 4, 2
ACCEPTED_SCORE = 0.7

_BYTE_KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"?-()", b"!",
    b"#$%&*+/<=>@[\\]^_`{|}~", b" \t\r\n\v\f",
]
N_FEATURES = len(_BYTE_KINDS) + 11


def quality_features(texts: pd.Series) -> np.ndarray:
    """One row of N_FEATURES numbers per text; all 0 for a null or empty text."""
    out = np.zeros((len(texts), N_FEATURES))
    kinds = np.full(256, len(_BYTE_KINDS))  # the last kind: bytes outside ASCII and control characters
    for kind, members in enumerate(_BYTE_KINDS):
        kinds[list(members)] = kind
    for row, text in zip(out, texts, strict=True):
        words = text.split() if text else []
        if not words:
            continue
        encoded = text.encode("utf-8", "replace")
        by_byte = np.bincount(np.frombuffer(encoded, np.uint8), minlength=256)
        row[: len(_BYTE_KINDS) + 1] = np.bincount(kinds, by_byte, len(_BYTE_KINDS) + 1) / len(encoded)
        counts = Counter(words)
        lines = text.split("\n")
        n = len(words)
        row[len(_BYTE_KINDS) + 1 :] = (
            np.log(len(text)),
            len(text) / n,
            len(counts) / n**0.8,  # texts find fewer new words the longer they are
            max(counts.values()) / n,
            sum(map(str.__eq__, words[1:], words)) / n,
            sum(not word[-1].isalnum() for word in counts) / len(counts),
            sum(map(str.isalpha, counts)) / len(counts),
            len(set(lines)) / len(lines),
            np.log(len(text) / len(lines) + 1),
            sum(counts[word] for word in counts if len(word) <= 3) / n,
        )
    return out


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for quality, from 0 to 1, as ``labels.quality`` marks it.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score
    of 0.7), one row per row of ``docs``.  The model learns from at most
    TRAINING_ROWS labelled documents, none of them held out (crc32 of the doc_id
    as text, modulo 4, is 2), and sees nothing but their text.

    Null and empty texts are scored like a text whose features are all 0.
    Without labels, or with labels of one kind only, every score is the smoothed
    share of label 1.  Labels other than 0 and 1 and other columns are ignored.
    A row without doc_id is scored and not held out.
    """
    sample = labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT_FOLD, TRAINING_ROWS)
    model = AdditiveModel(*features_of(sample, quality_features, N_FEATURES))
    return scored(docs, quality_features, model.score).select(
        "doc_id",
        F.coalesce(id_fold(FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
    )


def of_good_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model accepts, with all their columns; those without doc_id stay."""
    rejected = quality_scores(docs, labels).where("predicted = 0").select("doc_id")
    return docs.join(counted(rejected), "doc_id", "left_anti").select(*docs.columns)
