"""Data-quality jobs: each returns the rows that break a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators import hospitals, pricing, quality
from medlake.sources.tables import LAKE_TABLES, read_table

# Ownership codes accepted on hospital cost reports.
ACCEPTED_OWNERSHIP_CODES = [str(n) for n in range(1, 14)]

PRICE_HISTORY_REQUIRED = ["ndc", "nadac_per_unit", "start_date", "end_date", "is_first_price", "is_last_price"]


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Price-history rows with a null required column."""
    history = pricing.price_history(read_table(spark, folder, "nadac_prices"))
    return quality.not_null(history, PRICE_HISTORY_REQUIRED, ["ndc", "nadac_per_unit", "start_date", "end_date"])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids that repeat in the listed directory."""
    listed = read_table(spark, folder, "fda_products").where(F.col("directory") == "listed")
    return quality.unique(listed, "productid").select("productid", F.col("n").cast("bigint"))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital reports whose ownership code is not an accepted one."""
    reports = read_table(spark, folder, "hcris_reports")
    return quality.accepted_values(
        reports, "prvdr_ctrl_type_cd", ACCEPTED_OWNERSHIP_CODES, ["rpt_rec_num", "prvdr_ctrl_type_cd"]
    )


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Package lines whose product id has no product line in the same directory."""
    return quality.relationships(
        read_table(spark, folder, "fda_packages"), read_table(spark, folder, "fda_products"), ["directory", "productid"]
    )


def hospital_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per hospital cost report."""
    return hospitals.hospital_profiles(
        read_table(spark, folder, "hcris_reports"),
        read_table(spark, folder, "hcris_alpha"),
        read_table(spark, folder, "hcris_nmrc"),
    )


def data_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of the lake tables: whether each holds data, and its columns."""
    parts = []
    for name in LAKE_TABLES:
        table = read_table(spark, folder, name)
        columns = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.lit(f.nullable).alias("is_nullable"),
                )
                for f in table.schema.fields
            ]
        )
        has_data = table.select(F.lit(1).alias("one")).limit(1).groupBy().agg((F.count("one") > 0).alias("has_data"))
        parts.append(
            has_data.select(
                F.lit("lake").alias("schema_name"),
                F.lit(name).alias("table_name"),
                "has_data",
                F.lit("table").alias("materialized"),
                columns.alias("columns_info"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
