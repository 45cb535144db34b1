"""Toxicity by boosted trees over insult densities, address, capitals, punctuation and disguised spellings."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.boosting import BoostedTrees
from medlake.llm.labelled import features_of, id_fold, labelled_sample, scored

#: Labelled documents that a model is fitted on at most, and words its lexicon holds at most.
TRAINING_ROWS, LEXICON_WORDS = 20_000, 5_000
FOLDS, HELD_OUT_FOLD = 5, 0
TOXIC_SCORE = 0.5
#: Evidence (log-likelihood ratio) for a word being a mark of toxic texts: some, and firm.
SOME_EVIDENCE, FIRM_EVIDENCE = 4.0, 11.0

#: Common English insults; words of other languages are learned from the labels.
INSULTS = frozenset(
    "bastard bitch clown coward crap creep cretin disgusting dumb dumbass fool freak garbage idiot idiotic imbecile jerk "
    "liar loser moron moronic pathetic pig scum scumbag stupid trash ugly useless vermin worthless".split()
)
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti tus usted ustedes".split())
#: Digits and signs written for the letters they look like.
LOOKALIKES = str.maketrans("013457@$", "oieastas")

N_FEATURES = 11
_WORD = re.compile(r"[@$]{0,3}[^\W_]+(?:[@$*]{1,3}[^\W_]+)*[@$]{0,3}")
#: Signs between letters; at the ends they are common in plain words (mp3, $5, @name) and count in insults only.
_DISGUISED = re.compile(r"[013457@$*]*[a-z]+(?:[013457@$*]+[a-z]+)+[013457@$*]*")


def _words(text: str) -> list[str]:
    words = _WORD.findall(text.lower())
    if "@" in text or "$" in text:  # signs at the ends belong to a word only if they stand for its letters
        words = [word if word.translate(LOOKALIKES) in INSULTS else word.strip("@$") for word in words]
    return words


def toxicity_features(lexicon: dict[str, float]) -> Callable[[pd.Series], np.ndarray]:
    """A function from texts to rows of N_FEATURES numbers; all 0 for a null or empty text."""

    def features(texts: pd.Series) -> np.ndarray:
        out = np.zeros((len(texts), N_FEATURES))
        for row, text in zip(out, texts, strict=True):
            words = _words(text) if text else []
            if not words:
                continue
            distinct, n = set(words), len(words)
            disguised = {w: w.translate(LOOKALIKES) for w in distinct if not w.isalpha()}
            disguised = {w: plain for w, plain in disguised.items() if plain in INSULTS or _DISGUISED.fullmatch(w)}
            bad = (distinct & INSULTS) | {w for w, plain in disguised.items() if plain in INSULTS}
            places = [i for i, w in enumerate(words) if w in bad] if bad else []
            near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 5) : i + 6]) for i in places)
            learned = [lexicon[w] for w in distinct if w in lexicon]
            row[:] = (
                len(places), len(places) / n, near,
                sum(x for x in learned if x >= FIRM_EVIDENCE), sum(x >= FIRM_EVIDENCE for x in learned),
                sum(x for x in learned if x < FIRM_EVIDENCE) / len(distinct),
                sum(map(str.isupper, text.split())) / n, text.count("!") / n,
                sum(map(text.count, ".,;:?")) / n, len(disguised) / n, np.log(n),
            )
        return out

    return features


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for toxicity, from 0 to 1, as ``labels.toxic`` marks it.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score
    of 0.5), one row per row of ``docs``.  The lexicon and the trees learn from at
    most TRAINING_ROWS labelled documents, none of them held out (crc32 of the
    doc_id as text, modulo 5, is 0), and see nothing but their text.

    Null and empty texts are scored like a text whose features are all 0.
    Without labels, or with labels of one kind only, every score is the smoothed
    share of label 1.  Labels other than 0 and 1 and other columns are ignored.
    A row without doc_id is scored and not held out.
    """
    sample = labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT_FOLD, TRAINING_ROWS)
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    # trees see each half through words learned from the other, so they learn how far to trust the lexicon
    parts = [
        features_of(sample.where(half == k), toxicity_features(learned_lexicon(sample.where(half != k))), N_FEATURES)
        for k in (0, 1)
    ]
    x, y = (np.concatenate(both) for both in zip(*parts, strict=True))
    model = BoostedTrees(x, y)
    return scored(docs, toxicity_features(learned_lexicon(sample)), model.score).select(
        "doc_id",
        F.coalesce(id_fold(FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def learned_lexicon(sample: DataFrame) -> dict[str, float]:
    """Words that texts of label 1 use more than others do, with the evidence for each; LEXICON_WORDS at most."""
    in_text = sample.select("y", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    counts = in_text.where("word <> ''").groupBy("word").agg(F.sum("y").alias("toxic"), F.count("*").alias("n"))
    share = sample.agg(F.avg("y")).first()[0]
    if not share or share == 1:
        return {}
    used = F.col("toxic") / F.col("n")
    other = F.when(used < 1, (F.col("n") - F.col("toxic")) * F.log((1 - used) / (1 - share))).otherwise(0.0)
    evidence = F.col("toxic") * F.log(used / share) + other
    best = counts.where((F.col("toxic") > 1) & (used > 2 * share)).select("word", evidence.alias("evidence"))
    rows = best.where(F.col("evidence") >= SOME_EVIDENCE).orderBy(F.desc("evidence"), "word").limit(LEXICON_WORDS).collect()
    return {row.word: row.evidence for row in rows}
