"""Build, check and publish the marts.

``build_marts`` rebuilds every mart from a lake folder, writes each as a
Parquet table (replacing the previous build) with a description on every
column, runs the mart's not-null and uniqueness checks, and reports row
counts.  ``export_marts`` publishes dated and latest CSV and Parquet copies;
``export_populated_tables`` exports every lake table that holds data.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.sources.delimited import CSV_WRITE

from medlake.operators import quality
from medlake.plans import catalog, directory, enrichment, labels, pricing, publish, safety
from medlake.plans import quality as quality_jobs
from medlake.session import write_checkpoint
from medlake.sources.tables import read_table

# Marts built at a time: each is a chain of many joins, most of which leave executors idle.
MARTS_AT_ONCE = 4

# The published marts and the job that builds each.
MARTS = {
    "all_ndc_descriptions": catalog.all_ndc_descriptions,
    "all_ndcs_to_sources": catalog.all_ndcs_to_sources,
    "ndc_associations": directory.ndc_associations,
    "pack_size": directory.pack_size,
    "gtins": directory.gtins,
    "ndcs_to_label_images": labels.ndcs_to_label_images,
    "atc_to_products": enrichment.atc_to_products,
    "products_to_diseases": enrichment.products_to_diseases,
    "products_mart": catalog.products_mart,
    "product_synonyms": catalog.product_synonyms,
    "brand_related_ndcs": catalog.brand_related_ndcs,
    "products_to_inactive_ingredients": safety.products_to_inactive_ingredients,
    "pack_pricing": pricing.pack_pricing,
    "pack_pricing_history": pricing.pack_pricing_history,
}

# Checks run after each mart is written: (columns that must not be null, key that must not repeat).
MART_CHECKS = {
    "all_ndc_descriptions": (["ndc"], ["ndc"]),
    "all_ndcs_to_sources": (["ndc"], ["ndc"]),
    "ndc_associations": (["packagedescription", "ndc_line"], ["outer_ndc", "packagedescription", "ndc_line"]),
    "pack_size": (["packagedescription"], ["ndc11", "packagedescription"]),
    "gtins": (["ndc", "ndc11"], ["ndc"]),
    "ndcs_to_label_images": (["set_id", "ndc", "image_file"], ["set_id", "ndc", "image_file"]),
    "atc_to_products": ([], []),
    "products_to_diseases": (["clinical_product_rxcui"], []),
    "products_mart": (["product_rxcui"], []),
    "product_synonyms": (["product_rxcui", "source"], ["synonym", "product_rxcui", "source"]),
    "brand_related_ndcs": (["product_rxcui"], []),
    "products_to_inactive_ingredients": ([], []),
    "pack_pricing": (["ndc"], []),
    "pack_pricing_history": (["ndc"], []),
}

# Descriptions of the published columns.
COLUMN_DOCS = {
    "ndc": "package code (NDC) as written by its source, or its 11-digit form where the mart says so",
    "ndc11": "package code in 11-digit 5-4-2 form",
    "ndc10": "package code with dashes removed when that leaves ten digits",
    "ndc9": "labeler and product part of the package code (first nine digits)",
    "outer_ndc": "package code of the package whose description mentions the code",
    "outer_ndc11": "11-digit form of the outer package code",
    "ndc_line": "position of the code among the codes of the description",
    "packagedescription": "package description as written in the directory",
    "outermost_unit": "outermost container of the package",
    "innermost_unit": "innermost unit of the package (KIT for kits)",
    "total_product": "units per package: product of the positive quantities of the description",
    "gtin14": "GTIN-14 trade item number derived from the package code",
    "gtin12": "GTIN-12 (UPC-A) trade item number derived from the package code",
    "gs1_company_prefix": "GS1 company prefix derived from the labeler code",
    "rxcui": "terminology concept id",
    "rxnorm_description": "terminology name of the concept",
    "fda_description": "readable description from the drug directory",
    "active": "true when the terminology row is not suppressed",
    "prescribable": "true when the terminology row is in the prescribable subset",
    "rxnorm_historical_ndcs": "1 when the code appears in the code assignment history",
    "rxnorm_ndcs": "1 when the code is attached to a current terminology product",
    "fda_ndc_ndcs": "1 when the code is in the listed drug directory",
    "fda_excluded_ndcs": "1 when the code is in the excluded drug directory",
    "fda_unfinished_ndcs": "1 when the code is in the unfinished drug directory",
    "set_id": "label set id (all versions of one label)",
    "image_url": "public address of the label image",
    "image_file": "file name of the label image",
    "dailymed_spl_url": "public address of the label",
    "atc_1_code": "ATC level 1 code",
    "atc_1_name": "ATC level 1 name",
    "atc_2_code": "ATC level 2 code",
    "atc_2_name": "ATC level 2 name",
    "atc_3_code": "ATC level 3 code",
    "atc_3_name": "ATC level 3 name",
    "atc_4_code": "ATC level 4 code",
    "atc_4_name": "ATC level 4 name",
    "clinical_product_rxcui": "concept id of the clinical (generic) product",
    "clinical_product_name": "name of the clinical product",
    "clinical_product_tty": "term type of the clinical product",
    "via_ingredient_rxcui": "ingredient through which the product reaches the disease",
    "via_ingredient_name": "name of that ingredient",
    "via_ingredient_tty": "term type of that ingredient",
    "rela": "relation between the concept and the class",
    "rela_source": "source of the class relation",
    "class_id": "class id",
    "class_name": "class name",
    "class_type": "class type",
    "disease_id": "disease code",
    "disease_source": "vocabulary of the disease code",
    "disease_name": "disease name",
    "product_rxcui": "concept id of the product",
    "product_name": "name of the product",
    "product_tty": "term type of the product",
    "prescribable_name": "prescribable name of the product",
    "brand_vs_generic": "brand or generic",
    "brand_name": "brand name in the product name's brackets",
    "ingredient_name": "ingredient names of the clinical product",
    "dose_form_name": "dose form names of the clinical product",
    "ingredient_dose_form_name": "ingredient dose form names of the clinical product",
    "strength_name": "available strength of the product",
    "synonym": "a name of the product",
    "source": "where the name comes from",
    "ndc_product_rxcui": "product of the related package code",
    "ndc_product_name": "name of that product",
    "ndc_product_tty": "term type of that product",
    "product_startmarketingdate": "marketing start date of the directory product",
    "package_startmarketingdate": "marketing start date of the directory package",
    "fda_unii_code": "substance registry code of the inactive ingredient",
    "fda_unii_display_name": "substance registry name",
    "pubchem_id": "PubChem id of the substance",
    "preservative": "1 when the substance is a preservative",
    "inactive_ingredient_unii": "substance code of the inactive ingredient on the label",
    "inactive_ingredient_rxcui": "concept id of the inactive ingredient",
    "inactive_ingredient_name": "name of the inactive ingredient",
    "inactive_ingredient_tty": "term type of the inactive ingredient",
    "nadac_per_unit": "acquisition cost per pricing unit",
    "nadac_per_pack": "acquisition cost of one package",
    "mccpd_per_unit": "retail price per unit, as published",
    "mccpd_per_billing_unit": "retail price per billing unit, as published",
    "mccpd_per_pack": "retail price of one package",
    "mccpd_per_billing_pack": "retail billing price of one package",
    "pack_size": "units per package",
    "unit_of_measure": "innermost unit of the package",
    "saleable_unit": "outermost container of the package",
    "fda_package_description": "package description from the directory",
    "nadac_description": "survey description of the package",
    "mccpd_description": "retail description of the package",
    "start_date": "first day of the price interval",
    "end_date": "last day of the price interval",
}


def with_descriptions(df: DataFrame) -> DataFrame:
    """Attach a description to every column (stored in the Parquet schema metadata)."""
    return df.select(
        *[F.col(c).alias(c, metadata={"comment": COLUMN_DOCS.get(c, c.replace("_", " "))}) for c in df.columns]
    )


class MartCheckError(RuntimeError):
    pass


def check_mart(name: str, table: DataFrame) -> None:
    required, key = MART_CHECKS.get(name, ([], []))
    problems = []
    if required and quality.not_null(table, required, []).limit(1).count():
        problems.append(f"null in {required}")
    if key:
        repeated = table.groupBy(*key).count().where(F.col("count") > 1)
        if repeated.limit(1).count():
            problems.append(f"repeated key {key}")
    if problems:
        raise MartCheckError(f"{name}: " + "; ".join(problems))


def build_marts(spark: SparkSession, folder: str, warehouse: str, marts=None) -> DataFrame:
    """Rebuild the marts from the lake folder into ``warehouse``; one row per mart with its row count.

    A mart is checked before it replaces the published one, which stays when the check fails.
    """

    def build(name: str) -> tuple[str, int]:
        built = write_checkpoint(with_descriptions(MARTS[name](spark, folder)))
        check_mart(name, built)
        publish.replace_table(built, os.path.join(warehouse, name))
        return name, built.count()

    with ThreadPoolExecutor(MARTS_AT_ONCE) as pool:
        counts = list(pool.map(build, marts or MARTS))
    return spark.createDataFrame(counts, "mart_name string, row_count bigint")


def export_marts(spark: SparkSession, warehouse: str, root: str, run_date: dt.date, marts=None) -> DataFrame:
    """Publish dated and latest CSV and Parquet copies of each built mart."""
    rows = []
    for name in marts or MARTS:
        table = spark.read.parquet(os.path.join(warehouse, name))
        n = table.count()
        for fmt, copy, _ in publish.export_table(table, root, name, run_date):
            rows.append((name, fmt, copy, n))
    return spark.createDataFrame(rows, "mart_name string, format string, copy string, row_count bigint")


def export_populated_tables(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Export every lake table holding data as CSV (replacing the previous export)."""
    inventory = quality_jobs.data_availability(spark, folder).select("table_name", "has_data").collect()
    rows = []
    for item in inventory:
        if not item["has_data"]:
            rows.append((item["table_name"], False, 0))
            continue
        table = read_table(spark, folder, item["table_name"])
        csv_ready = table.select(
            *[
                F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("array", "map", "struct") else F.col(f.name)
                for f in table.schema.fields
            ]
        )
        path = os.path.join(target, item["table_name"])
        # Standard CSV quoting (quotes doubled), so text with quotes and line breaks reads back whole.
        # Such files are read back one per task, so rows are spread over files of moderate size.
        csv_ready.hint("rebalance").write.mode("overwrite").options(**CSV_WRITE).csv(path)
        written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()
        rows.append((item["table_name"], True, written))
    return spark.createDataFrame(rows, "table_name string, exported boolean, row_count bigint")
