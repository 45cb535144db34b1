"""Conform a source table to its published columns: rename, cast and add the 11-digit code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.functions.ndc import ndc_to_11


def conform_source(df: DataFrame, columns: dict, ndc_column: str | None = None, types: dict | None = None) -> DataFrame:
    """Select ``columns`` (published name -> source name), cast those named in
    ``types`` (with ``try_cast``, so free text never fails the job), and, when
    ``ndc_column`` is given, add its 11-digit form as ``ndc11``."""
    types = types or {}
    cols = []
    for name, source in columns.items():
        c = F.col(source)
        if name in types:
            c = c.cast("string").try_cast(types[name])
        cols.append(c.alias(name))
    if ndc_column is not None:
        cols.append(ndc_to_11(F.col(ndc_column)).alias("ndc11"))
    return df.select(*cols)
