"""Versions of label documents: the newest of each set, and what changed from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_version_as_number(extracted: DataFrame) -> DataFrame:
    """Version numbers as integers, null where a label has none or no number."""
    return extracted.withColumn("version_number", F.col("version_number").try_cast("int"))


def newest_labels(extracted: DataFrame) -> DataFrame:
    """The document of each set with the greatest version, then effective date, then document id."""
    order = ["version_number", "effective_date", "document_id"]
    newest = with_version_as_number(extracted).groupBy("set_id").agg(
        F.max(F.struct(*order, *[c for c in extracted.columns if c not in (*order, "set_id")])).alias("newest")
    )
    return newest.select("set_id", "newest.*")


def label_changes(extracted: DataFrame) -> DataFrame:
    """What each label document changed against the one before it in its set.

    Documents are in order of version number (none first), effective date and
    document id; versions may be skipped.  The first document of a set has no row.
    Package codes compare as written.
    """
    # a digest of the text is enough to tell whether it changed, and cheaper to shuffle
    states = with_version_as_number(extracted).select(
        "set_id", "document_id", "version_number", "effective_date",
        F.array_sort(F.array_distinct(F.coalesce("ndcs", F.array().cast("array<string>")))).alias("ndcs"),
        F.sha2("interaction_text", 256).alias("interaction"),
    )
    in_order = Window.partitionBy("set_id").orderBy(
        F.col("version_number").asc_nulls_first(), F.col("effective_date").asc_nulls_first(), F.col("document_id").asc_nulls_first()
    )
    before = states.withColumn("previous", F.lag(F.struct("document_id", "ndcs", "interaction")).over(in_order))
    return before.where(F.col("previous").isNotNull()).select(
        "set_id", "document_id", F.col("previous.document_id").alias("previous_document_id"), "version_number", "effective_date",
        F.array_except("ndcs", "previous.ndcs").alias("added_ndcs"),
        F.array_except("previous.ndcs", "ndcs").alias("removed_ndcs"),
        (~F.col("interaction").eqNullSafe(F.col("previous.interaction"))).alias("interaction_changed"),
    )
