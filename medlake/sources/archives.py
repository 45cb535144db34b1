"""Zip archives as rows of their members.

Archive files are listed and read by Spark's ``binaryFile`` source (one row per
archive, spread over tasks); each task expands its archives, nested ones
included, and emits the members whose file name matches a pattern.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from medlake.sources import zip_members

cloudpickle.register_pickle_by_value(zip_members)


def unpack_archives(spark: SparkSession, path: str, member_pattern: str = "*.xml", archive_glob: str = "*.zip") -> DataFrame:
    """Rows (archive, container, member, content): ``container`` is the innermost zip holding the member."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", archive_glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    return files.mapInArrow(zip_members.member_batches(member_pattern), from_arrow_schema(zip_members.MEMBERS))
