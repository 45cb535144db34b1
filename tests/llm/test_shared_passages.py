"""Removal of shared passages against a brute-force search, on small texts made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from medlake.llm import shared_passages as module
from medlake.llm.shared_passages import without_shared_passages


def by_brute_force(rows: list[tuple]) -> list[tuple]:
    order = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    earliest: dict[bytes, float] = {}
    texts = [(text or "").encode() for _, text in rows]
    for number, data in zip(order, texts, strict=True):
        for i in range(len(data) - 49):
            earliest[data[i : i + 50]] = min(number, earliest.get(data[i : i + 50], number))
    found = []
    for (doc_id, _), number, data in zip(rows, order, texts, strict=True):
        gone = {i + k for i in range(len(data) - 49) if earliest[data[i : i + 50]] < number for k in range(50)}
        starts = sorted(i for i in gone if i - 1 not in gone)
        stops = sorted(i + 1 for i in gone if i + 1 not in gone)
        found.append((doc_id, len(data), list(zip(starts, stops, strict=True)), bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(found, key=repr)


@pytest.mark.parametrize(("at_once", "frequent"), [(100_000, 10_000), (40, 10_000), (40, 5), (100_000, 1)])
def test_equal_to_brute_force(spark, monkeypatch, at_once, frequent):
    monkeypatch.setattr(module, "PIECES_AT_ONCE", at_once)
    monkeypatch.setattr(module, "FREQUENT", frequent)
    rng = random.Random(11)
    passages = ["".join(rng.choice("abcde ü") for _ in range(rng.choice([30, 49, 50, 51, 70, 200]))) for _ in range(30)]
    rows: list[tuple] = [(i * 3, "".join(rng.choice([*passages, "ab" * 40, "-", "x" * 70, "yz é"]) for _ in range(rng.randrange(12)))) for i in range(150)]
    rows += [(1000, None), (1001, ""), (1002, "short"), (None, passages[5] + passages[5]), (None, passages[5] * 2), rows[4], rows[4],
             (rows[5][0], "q" * 80), (2000, "q" * 60), (2001, "a\x00b" * 30), (2002, "\x00" * 49), (1003, "\x00b" + "a\x00b" * 20)]
    rows += [(3000 + i, "copied " * 30) for i in range(50)]
    table = spark.createDataFrame([(*row, "other") for row in rows], "doc_id long, text string, kept string").repartition(5)
    found = without_shared_passages(table).collect()
    assert sorted(((r.doc_id, r.n_bytes, [tuple(span) for span in r.removed], bytes(r.kept)) for r in found), key=repr) == by_brute_force(rows)


def test_no_documents(spark):
    assert without_shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_with_only_a_common_phrase_are_not_compared():
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghij", k=100)) + " in the presence of " + "".join(rng.choices("abcdefghij", k=100)) for _ in range(50)]
    anchors = [set(module.cut(np.frombuffer(text.encode(), "uint8"), np.array([0, len(text)]))[3].tolist()) for text in texts]
    assert sum(map(len, anchors)) == len(set.union(*anchors))
