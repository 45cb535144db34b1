"""Jobs over label substances, the substance registry and recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators import safety
from medlake.operators import terminology as t
from medlake.sources import responses as r
from medlake.sources.tables import read_table
from medlake.functions.ndc import ndc_to_11

# Stand-in lookup lists built from the registry by name: the curated gluten,
# dye and preservative lists are supplied by the caller in production.
GLUTEN_SUFFIXES = (" GLUTEN",)
DYE_SUFFIXES = (" DYE",)
PRESERVATIVE_SUFFIXES = (" PARABEN", " BENZOATE")


def _flags(spark, folder) -> DataFrame:
    substances = read_table(spark, folder, "unii_substances")
    return safety.flag_substances(
        substances,
        safety.substances_named(substances, *GLUTEN_SUFFIXES),
        safety.substances_named(substances, *DYE_SUFFIXES),
    )


def flag_substances(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows flagged as gluten sources or dyes."""
    return _flags(spark, folder)


def ndc_excipient_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Gluten and dye excipients per label product and package code."""
    atoms = read_table(spark, folder, "rxn_atoms")
    rels = read_table(spark, folder, "rxn_rels")
    attrs = read_table(spark, folder, "rxn_attrs")
    return safety.ndc_excipient_flags(
        t.label_substances(atoms, rels), _flags(spark, folder), t.all_ndcs_to_rxcuis(atoms, attrs)
    )


def products_to_inactive_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Label products with each inactive ingredient and a preservative flag."""
    substances = read_table(spark, folder, "unii_substances")
    labels = t.label_substances(read_table(spark, folder, "rxn_atoms"), read_table(spark, folder, "rxn_rels"))
    preservatives = safety.substances_named(substances, *PRESERVATIVE_SUFFIXES)
    return safety.products_to_inactive_ingredients(labels, substances, preservatives)


def recall_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Every product package code with its ingredients, labeler, application and recalls."""
    atoms = read_table(spark, folder, "rxn_atoms")
    rels = read_table(spark, folder, "rxn_rels")
    attrs = read_table(spark, folder, "rxn_attrs")
    recalls = r.recall_reports(read_table(spark, folder, "responses"))
    listed = listed_packages(spark, folder)
    return safety.recall_exposure(
        t.ndcs_to_products(atoms, rels, attrs),
        t.product_ingredients(atoms, rels),
        safety.recall_ndcs_from_text(recalls),
        safety.recall_ndcs_from_json(recalls),
        t.label_substances(atoms, rels),
        listed,
    )


def listed_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Listed-directory packages joined to their product line, with the 11-digit code."""
    packages = read_table(spark, folder, "fda_packages").where(F.col("directory") == "listed")
    products = read_table(spark, folder, "fda_products").where(F.col("directory") == "listed")
    return packages.select("productid", ndc_to_11("ndcpackagecode").alias("ndc11")).join(
        products.select("productid", "labelername", "applicationnumber"), "productid"
    )


def supply_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Packages and labelers of each clinical product, and how many are outside shortages and ongoing recalls."""
    from medlake.plans import directory, terminology
    from medlake.sources.pages import shortage_ndcs

    responses = read_table(spark, folder, "responses")
    return safety.supply_risk(
        directory.refresh_fda_directory(spark, folder).where("directory = 'listed'"),
        terminology.ndcs_to_products(spark, folder), shortage_ndcs(responses), r.recall_reports(responses),
    )
