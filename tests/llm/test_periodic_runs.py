"""Periodic runs against a brute-force search, on small texts made up here."""

from __future__ import annotations

import random

import pytest

from medlake.llm.periodic_runs import periodic_runs, z_function


def runs_by_brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, from the definition."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = stop + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def periodic(rng: random.Random, letters: str, period: int, length: int) -> list[str]:
    root = [rng.choice(letters) for _ in range(period)]
    return [root[i % period] for i in range(length)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [None, "", " \t\n ", "a", "a " * 23, "a " * 24, "b " + "a " * 5000 + "b", "x y " * 12 + "x"]
    for period in (1, 2, 7, 8, 9, 15, 16, 17, 31, 33, 64, 100, 257):
        for times in (2.9, 3, 3.4, 8):
            words = periodic(rng, "abcdefghijkl", period, int(period * times))
            made.append(" ".join(periodic(rng, "mnop", 5, rng.randrange(40)) + words + periodic(rng, "qrst", 3, rng.randrange(60))))
    for _ in range(120):  # few kinds of words make many runs, some inside others
        parts = [periodic(rng, "ab", rng.randrange(1, 12), rng.randrange(1, 60)) for _ in range(rng.randrange(1, 7))]
        made.append("  ".join(w for part in parts for w in part * rng.choice([1, 1, 3, 4])))
    return made


def test_runs_and_texts_equal_brute_force(spark, texts):
    rows = [(i, text, "other") for i, text in enumerate(texts)] + [(None, "c d " * 20, "other"), (5, texts[5], "other"), (5, "e " * 30, "other")]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(5)).collect()
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = runs_by_brute_force(words)
        expected.append((doc_id, runs, collapsed(words, runs)))
    assert sorted(((r.doc_id, [tuple(run) for run in r.runs], r.text) for r in found), key=repr) == sorted(expected, key=repr)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string, period long")).count() == 0


def test_z_function():
    assert z_function(list("aabaab")) == [0, 1, 0, 3, 1, 0]
    assert z_function([]) == []
