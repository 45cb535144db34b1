"""Joins that send a table to every executor only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.session import write_checkpoint

#: Keys that every executor can hold: one million take about 30 MB.
BROADCAST_KEYS = 1_000_000


def counted(keys: DataFrame) -> DataFrame:
    """Write a table of distinct keys and mark it for broadcasting if it is small enough.

    Joined with long texts, a small table of ids so spares shuffling the texts;
    a larger one is left to a shuffled join.
    """
    keys = write_checkpoint(keys.distinct())
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
