"""Loading jobs: terminology releases and drug directory files into typed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators import directory as directory_ops
from medlake.operators import hospitals
from medlake.plans.publish import replace_table
from medlake.sources import catalog, checked_responses, delimited, responses
from medlake.versioned import VersionedTable

RRF_FILES = {"rxn_atoms": "RXNCONSO.RRF", "rxn_rels": "RXNREL.RRF", "rxn_attrs": "RXNSAT.RRF"}


def load_terminology_release(spark: SparkSession, release_folder: str, target_root: str) -> DataFrame:
    """Load the three release files into typed tables, replacing the previous
    release, and report the rows written per table.  Rows missing a required
    field are left out and written to a ``<table>_rejected`` folder."""
    counts = []
    for table, file_name in RRF_FILES.items():
        rows = delimited.read_rrf(spark, os.path.join(release_folder, file_name), table)
        good, bad = delimited.split_required(rows, delimited.RRF_REQUIRED[table])
        replace_table(good, os.path.join(target_root, table))
        replace_table(bad, os.path.join(target_root, f"{table}_rejected"))
        written = spark.read.parquet(os.path.join(target_root, table))
        counts.append(written.select(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_source_files(spark: SparkSession, files: dict[str, str], target_root: str) -> DataFrame:
    """Load release files into one typed table per source and report the rows written to each.

    ``files`` maps a source of the catalogue to its path or pattern.  Each table
    replaces its previous load once all its rows are written; a malformed row or a null
    in a required column stops the job and leaves that table as it was.
    """
    counts = [
        (name, VersionedTable(spark, os.path.join(target_root, name)).replace(catalog.read_source(spark, path, catalog.LAYOUTS[name])))
        for name, path in files.items()
    ]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def publish_hospital_profiles(spark: SparkSession, loaded_root: str, target: str) -> DataFrame:
    """Derive one profile per hospital from the loaded cost reports and replace the table of profiles."""
    reports, text_cells, number_cells = [
        VersionedTable(spark, os.path.join(loaded_root, name)).read() for name in ("hcris_reports", "hcris_alpha", "hcris_nmrc")
    ]
    table = VersionedTable(spark, target)
    table.replace(hospitals.hospital_profiles(reports, text_cells, number_cells))
    return table.read()


def publish_checked_responses(spark: SparkSession, saved_responses: DataFrame, usable: str, rejected: str) -> DataFrame:
    """Split saved responses into a table for the loads and one of rejects with their bodies, and list the rejects."""
    checked = checked_responses.checked_responses(saved_responses)
    rejects = VersionedTable(spark, rejected)
    rejects.replace(checked.where(F.col("reason").isNotNull()))
    passed = VersionedTable(spark, usable)
    passed.replace(checked.where(F.col("reason").isNull()).drop("reason"))
    calls = passed.read().withColumn("reason", F.lit(None).cast("string")).unionByName(rejects.read())
    return checked_responses.rejected_responses(calls)


def publish_recalls(spark: SparkSession, saved_responses: DataFrame, target: str) -> DataFrame:
    """Replace the table of recalls by those in the saved pages; a recall without number stops the job."""
    table = VersionedTable(spark, target)
    table.replace(responses.recall_reports(saved_responses))
    return table.read()


# Columns of the directory files, in file order.
DIRECTORY_PRODUCT_COLUMNS = [
    "productid", "productndc", "producttypename", "proprietaryname", "proprietarynamesuffix", "nonproprietaryname",
    "dosageformname", "routename", "startmarketingdate", "endmarketingdate", "marketingcategoryname",
    "applicationnumber", "labelername", "substancename", "active_numerator_strength", "active_ingred_unit",
    "pharm_classes", "deaschedule", "ndc_exclude_flag", "listing_record_certified_through",
]
DIRECTORY_PACKAGE_COLUMNS = [
    "productid", "productndc", "ndcpackagecode", "packagedescription", "startmarketingdate", "endmarketingdate",
    "ndc_exclude_flag", "sample_package",
]
# The unfinished directory has no brand, route, application, class and flag columns.
UNFINISHED_PRODUCT_COLUMNS = [
    "productid", "productndc", "producttypename", "nonproprietaryname", "dosageformname", "startmarketingdate",
    "endmarketingdate", "marketingcategoryname", "labelername", "substancename", "active_numerator_strength",
    "active_ingred_unit", "deaschedule", "listing_record_certified_through",
]
UNFINISHED_PACKAGE_COLUMNS = DIRECTORY_PACKAGE_COLUMNS[:6]


def refresh_fda_directory(spark: SparkSession, files: dict, target_root: str) -> None:
    """Load the directories' tab-separated Windows-1252 files and publish one
    package-level table per directory (partitioned by directory, replaced).

    ``files`` maps a directory name to its (product file, package file).
    """
    products, packages = [], []
    for directory, (product_file, package_file) in files.items():
        unfinished = directory == "unfinished"
        product_columns = UNFINISHED_PRODUCT_COLUMNS if unfinished else DIRECTORY_PRODUCT_COLUMNS
        package_columns = UNFINISHED_PACKAGE_COLUMNS if unfinished else DIRECTORY_PACKAGE_COLUMNS
        pr = delimited.read_delimited(
            spark, product_file, delimited.string_schema(product_columns), sep="\t", encoding="windows-1252", quoted=False
        )
        pk = delimited.read_delimited(
            spark, package_file, delimited.string_schema(package_columns), sep="\t", encoding="windows-1252", quoted=False
        )
        products.append(pr.withColumn("directory", F.lit(directory)))
        packages.append(pk.withColumn("directory", F.lit(directory)))
    all_products = products[0]
    for p in products[1:]:
        all_products = all_products.unionByName(p, allowMissingColumns=True)
    all_packages = packages[0]
    for p in packages[1:]:
        all_packages = all_packages.unionByName(p, allowMissingColumns=True)
    for name in DIRECTORY_PRODUCT_COLUMNS:
        if name not in all_products.columns:
            all_products = all_products.withColumn(name, F.lit(None).cast("string"))
    for name in DIRECTORY_PACKAGE_COLUMNS:
        if name not in all_packages.columns:
            all_packages = all_packages.withColumn(name, F.lit(None).cast("string"))
    table = directory_ops.directory_packages(all_packages, all_products)
    replace_table(table, target_root, partition_by=["directory"])
