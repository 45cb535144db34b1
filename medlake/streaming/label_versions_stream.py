"""Keep the latest version of every label set while label documents arrive.

A micro-batch reads the header of each new document in the JVM (XPath on the
label XML), keeps the newest version per set within the batch, and merges it
into a table bucketed by set id: the newest of the stored and the new version
wins.  The table switches to a new version once it is complete.  The merge is a maximum, so replaying a batch changes nothing, and
repeated or out-of-order documents give the same final table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.session import write_checkpoint
from medlake.versioned import VersionedTable

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("set_id", T.StringType()),
        T.StructField("zip_file", T.StringType()),
        T.StructField("xml_file", T.StringType()),
        T.StructField("xml_content", T.StringType()),
    ]
)

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("set_id", T.StringType()),
        T.StructField("document_id", T.StringType()),
        T.StructField("version_number", T.IntegerType()),
        T.StructField("effective_date", T.StringType()),
        T.StructField("zip_file", T.StringType()),
    ]
)


def _header(path: str):
    return F.xpath_string("xml_content", F.lit(path))


def label_versions(documents: DataFrame) -> DataFrame:
    """Set id, document id, version (as a number), effective date and archive of each document."""
    return documents.select(
        "set_id",
        F.nullif(_header("/*[local-name()='document']/*[local-name()='id']/@root"), F.lit("")).alias("document_id"),
        _header("/*[local-name()='document']/*[local-name()='versionNumber']/@value")
        .try_cast("int")
        .alias("version_number"),
        _header("/*[local-name()='document']/*[local-name()='effectiveTime']/@value").alias("effective_date"),
        "zip_file",
    )


def newest_per_set(versions: DataFrame) -> DataFrame:
    """The newest document per set: greatest version, then effective date, then document id."""
    best = versions.groupBy("set_id").agg(
        F.max(F.struct("version_number", "effective_date", "document_id", "zip_file")).alias("b")
    )
    return best.select(
        "set_id", "b.document_id", "b.version_number", "b.effective_date", "b.zip_file"
    )


class LabelVersionsStream:
    """Paths and settings of one maintained latest-version table (see module doc)."""

    def __init__(self, spark: SparkSession, source: str, root: str, buckets: int = 64, files_per_batch: int = 1):
        self.spark = spark
        self.source = source
        self.root = root
        self.files_per_batch = files_per_batch
        self.latest = VersionedTable(spark, os.path.join(root, "latest"), LATEST_SCHEMA, key="set_id", buckets=buckets)
        self.checkpoint = os.path.join(root, "_checkpoint")

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        fresh = write_checkpoint(newest_per_set(label_versions(batch)))  # parsed once, read twice
        touched = self.latest.buckets_of(fresh)
        if touched:
            self.latest.replace(newest_per_set(self.latest.read(touched).unionByName(fresh)))

    def run(self, until_done: bool = True):
        stream = (
            self.spark.readStream.schema(LABEL_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.source)
        )
        writer = stream.writeStream.foreachBatch(self.merge_batch).option("checkpointLocation", self.checkpoint)
        if until_done:
            writer.trigger(availableNow=True).start().awaitTermination()
            return None
        return writer.start()

    def published(self) -> DataFrame:
        return self.latest.read()
