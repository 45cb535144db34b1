"""Parquet tables that are replaced, whole or by bucket, without ever being seen half written.

Each write goes to a folder of its own.  Only when it is complete is one small file
added that names the folders of the new version, and readers follow the newest such
file.  A job that stops midway leaves the version before it in place, and readers that
have begun on an older version can finish.

Layout: ``data/<write>/`` (with ``bucket=<n>/`` folders in bucketed tables) and
``versions/``, whose rows are (version, bucket, folder).  A table has one writer at a
time.  Folders that no recent version names are left for the store's retention rules.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSIONS = "version long, bucket int, folder string"


class VersionedTable:
    """One such table at ``path``; with a ``key`` its rows lie in buckets by that column's hash."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None, key: str | None = None, buckets: int = 64):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.buckets = buckets

    def _newest(self) -> tuple[int, dict[int | None, str]]:
        """The newest version's number, 0 before the first write, and the folder of each bucket."""
        try:
            versions = self.spark.read.schema(VERSIONS).parquet(os.path.join(self.path, "versions"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        newest = versions.agg(F.max("version")).first()[0]
        if newest is None:
            return 0, {}
        return newest, {row.bucket: row.folder for row in versions.where(F.col("version") == newest).collect()}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The newest version, or only some of its buckets; an empty table if nothing was written and a schema is known."""
        _, folders = self._newest()
        if buckets is not None:
            folders = {bucket: folders[bucket] for bucket in buckets if bucket in folders}
        if not folders:
            if self.schema is None:
                raise FileNotFoundError(f"no version of the table at {self.path}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(*[os.path.join(self.path, folder) for folder in folders.values()])

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that rows fall into, at most as many as the table has."""
        return sorted(row[0] for row in rows.select(self._bucket()).distinct().collect())

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def replace(self, rows: DataFrame) -> int:
        """Replace the table, or in a bucketed table those buckets that ``rows`` has; returns how many rows were written.

        ``rows`` may be derived from the table itself.  If a row fails, nothing changes.
        """
        folder = os.path.join("data", uuid.uuid4().hex)
        target = os.path.join(self.path, folder)
        count = Observation()
        if self.key is None:
            rows.observe(count, F.count(F.lit(1)).alias("rows")).write.parquet(target)
            version, folders = self._newest()[0], {None: folder}
        else:
            rows.select("*", self._bucket()).observe(count, F.count(F.lit(1)).alias("rows")).write.partitionBy("bucket").parquet(target)
            version, folders = self._newest()
            if count.get["rows"]:
                written = self.spark.read.parquet(target).select("bucket").distinct().collect()  # read from folder names
                folders = folders | {row.bucket: os.path.join(folder, f"bucket={row.bucket}") for row in written}
        # a single task writes a single file, which appears as a whole
        listing = self.spark.createDataFrame([(version + 1, bucket, name) for bucket, name in folders.items()], VERSIONS)
        listing.coalesce(1).write.mode("append").parquet(os.path.join(self.path, "versions"))
        return count.get["rows"]
