"""Maintain price intervals while weekly survey releases arrive.

Each micro-batch reduces its lines to interval aggregates (code, price, unit,
effective date -> last release seen, newest description) and merges them into
a state table bucketed by code.  The price history of every bucket the batch
touched is then recomputed from the merged state and published, replacing
those buckets only.  Both tables switch to a new version once it is complete, so
a stop at any moment loses nothing.  Because the state merge is a maximum, a batch
replayed after a restart leaves the same state, and after all releases the
published table equals the batch price history of the whole survey, whatever the
order or split of the releases.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from medlake.operators import pricing
from medlake.versioned import VersionedTable

SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("ndc_description", T.StringType()),
        T.StructField("ndc", T.StringType()),
        T.StructField("nadac_per_unit", T.DecimalType(12, 5)),
        T.StructField("effective_date", T.DateType()),
        T.StructField("pricing_unit", T.StringType()),
        T.StructField("pharmacy_type_indicator", T.StringType()),
        T.StructField("otc", T.StringType()),
        T.StructField("explanation_code", T.StringType()),
        T.StructField("classification_for_rate_setting", T.StringType()),
        T.StructField("corresponding_generic_drug_nadac_per_unit", T.StringType()),
        T.StructField("corresponding_generic_drug_effective_date", T.DateType()),
        T.StructField("as_of_date", T.DateType()),
    ]
)

INTERVAL_SCHEMA = T.StructType(
    [
        T.StructField("ndc", T.StringType()),
        T.StructField("nadac_per_unit", T.DecimalType(12, 5)),
        T.StructField("pricing_unit", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("last_seen", T.DateType()),
        T.StructField(
            "latest",
            T.StructType([T.StructField("age", T.IntegerType()), T.StructField("ndc_description", T.StringType())]),
        ),
    ]
)


class PriceHistoryStream:
    """Paths and settings of one maintained price history.

    ``source`` is the folder where release files (Parquet survey lines) land;
    ``root`` holds the merged state, the published history and the stream
    checkpoint; it must be on shared storage.
    """

    def __init__(self, spark: SparkSession, source: str, root: str, buckets: int = 64, files_per_batch: int = 1):
        self.spark = spark
        self.source = source
        self.root = root
        self.files_per_batch = files_per_batch
        self.state = VersionedTable(spark, os.path.join(root, "intervals"), INTERVAL_SCHEMA, key="ndc", buckets=buckets)
        self.history = VersionedTable(spark, os.path.join(root, "history"), key="ndc", buckets=buckets)
        self.checkpoint = os.path.join(root, "_checkpoint")

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read twice (its buckets, then the merge); the file
        # source replays it exactly, so it needs no copy of its own.
        fresh = pricing.price_intervals(batch).select(*INTERVAL_SCHEMA.fieldNames())
        touched = self.state.buckets_of(fresh)
        if touched:
            self.state.replace(pricing.merge_intervals(self.state.read(touched).unionByName(fresh)))
            self.history.replace(pricing.history_from_intervals(self.state.read(touched)))

    def run(self, until_done: bool = True):
        """Start the stream; with ``until_done`` process the files present and stop."""
        stream = (
            self.spark.readStream.schema(SURVEY_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.source)
        )
        writer = stream.writeStream.foreachBatch(self.merge_batch).option("checkpointLocation", self.checkpoint)
        if until_done:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            return None
        return writer.start()

    def published(self) -> DataFrame:
        """The maintained price history."""
        return self.history.read()
