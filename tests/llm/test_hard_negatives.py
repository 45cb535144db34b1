"""Hard negatives against comparing everything with everything, on made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from medlake.llm import hard_negatives as module
from medlake.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, rank string"


def by_brute_force(rows: list[tuple]) -> list[tuple]:
    usable = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector, _ in rows
              if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i, of) for i, (of, other) in usable.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(i, -s) for s, i, of in scored if of != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            found += [(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(fitting[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [8192, 7])
def test_equal_to_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(module, "FIRST_STEP", 8)
    rng = random.Random(3)
    # eighths are exact in single precision and make many ties
    centres = [[rng.randrange(-8, 9) / 8 for _ in range(6)] for _ in range(5)]
    rows = [(i, rng.randrange(3), [c + rng.randrange(-2, 3) / 8 for c in rng.choice(centres)], "x") for i in range(400)]
    rows += [(1000, 1, [0.0] * 6, None), (1010, None, [1.0] * 6, ""), (1020, 1, None, ""), (1030, 1, [math.nan] + [1.0] * 5, ""),
             (1040, 2, [math.inf] + [1.0] * 5, ""), (1050, 2, [None] + [1.0] * 5, ""), (None, 1, [1.0] * 6, ""), (1060, 9, [1.0] * 6, "")]
    table = spark.createDataFrame([*rows, rows[0], rows[7], rows[7]], SCHEMA).repartition(5)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = by_brute_force(rows)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
