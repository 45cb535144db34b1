"""Data-quality checks.  Each returns the offending rows; an empty result means the rule holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null(df: DataFrame, required: list[str], keep: list[str]) -> DataFrame:
    """Rows with a null in any required column, naming the first such column."""
    failed = None
    for name in reversed(required):
        failed = F.when(F.col(name).isNull(), F.lit(name)) if failed is None else F.when(
            F.col(name).isNull(), F.lit(name)
        ).otherwise(failed)
    return df.where(failed.isNotNull()).select(*keep, failed.alias("failed_column"))


def unique(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values that occur more than once, with their number of rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def accepted_values(df: DataFrame, column: str, accepted: list[str], keep: list[str]) -> DataFrame:
    """Rows whose non-null value lies outside the accepted list."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted)).select(*keep)


def relationships(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct child keys with no parent row carrying the same keys."""
    present = child.select(*keys).where(F.col(keys[-1]).isNotNull()).distinct()
    return present.join(parent.select(*keys).distinct(), keys, "left_anti")
