"""Access to the raw tables of a lake folder.

A lake folder holds one Parquet table per source, named ``<table>.parquet``.
Columns are pruned and filters pushed into the scan by Spark, so readers
return the whole table lazily and let each job select what it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The raw drug-data tables and what each holds.
LAKE_TABLES = {
    "fda_products": "product listing lines of the listed, excluded and unfinished drug directories",
    "fda_packages": "package lines of the three drug directories",
    "nadac_prices": "weekly acquisition-cost survey lines",
    "rxn_atoms": "terminology atoms (concept names by vocabulary and term type)",
    "rxn_rels": "typed terminology edges, stored in both directions",
    "rxn_attrs": "terminology attributes (package codes, strengths, classes)",
    "spl_labels": "product label documents (HL7 label XML)",
    "responses": "saved web-service calls and pages",
    "unii_substances": "substance registry",
    "hcris_reports": "hospital cost reports, one per hospital and fiscal year",
    "hcris_alpha": "text cells of hospital cost reports",
    "hcris_nmrc": "numeric cells of hospital cost reports",
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of a lake folder."""
    return spark.read.parquet(table_path(folder, name))


class Lake:
    """Lazy accessor for the tables of one lake folder: ``Lake(spark, path).fda_packages``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
