"""Writing published tables: replace-on-load tables, release merges and exports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.sources.delimited import CSV_WRITE

from medlake.operators import pricing


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing the previous load."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_snapshot_releases(snapshots: DataFrame, path: str) -> None:
    """Write typed snapshots partitioned by release, replacing only the releases present."""
    (
        snapshots.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of_date")
        .parquet(path)
    )


def merge_price_release(spark: SparkSession, prices: DataFrame, release: dt.date, path: str) -> None:
    """Merge one weekly release into the snapshot table.

    The release's de-duplicated lines replace its own partition, so merging a
    release again, or releases in any order, leaves the same table; a rerun
    after a stop rewrites the same partition.
    """
    lines = pricing.price_snapshots(prices.where(F.col("as_of_date") == F.lit(release)))
    write_snapshot_releases(lines, path)


def read_snapshots(spark: SparkSession, path: str, up_to: dt.date | None = None) -> DataFrame:
    """The snapshot table in its declared column order, optionally up to a release."""
    table = spark.read.parquet(path)
    if up_to is not None:
        table = table.where(F.col("as_of_date") <= F.lit(up_to))
    return table.select(*pricing.SNAPSHOT_COLUMNS)


def load_price_snapshots(prices: DataFrame, snapshot_path: str, quarantine_path: str) -> None:
    """Validate incoming survey lines: bad ones go to quarantine, good ones to the snapshots."""
    replace_table(pricing.validate_price_snapshots(prices), quarantine_path)
    replace_table(pricing.price_snapshots(pricing.valid_prices(prices)), snapshot_path)


def export_table(df: DataFrame, root: str, name: str, run_date: dt.date, formats=("csv", "parquet")) -> list[tuple]:
    """Write a dated copy and a latest copy of a table in each format; returns (format, copy, path)."""
    written = []
    for fmt in formats:
        for copy, folder in (("dated", run_date.isoformat()), ("latest", "latest")):
            path = os.path.join(root, folder, name, fmt)
            writer = df.write.mode("overwrite")
            if fmt == "csv":
                writer.options(**CSV_WRITE).csv(path)
            else:
                writer.parquet(path)
            written.append((fmt, copy, path))
    return written
