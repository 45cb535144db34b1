"""Jobs building the published catalogue marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators import catalog
from medlake.operators import directory as directory_ops
from medlake.operators import terminology as t
from medlake.sources import responses as r
from medlake.sources.tables import read_table


class _Inputs:
    def __init__(self, spark: SparkSession, folder: str):
        self.atoms = read_table(spark, folder, "rxn_atoms")
        self.rels = read_table(spark, folder, "rxn_rels")
        self.attrs = read_table(spark, folder, "rxn_attrs")
        self.packages = read_table(spark, folder, "fda_packages")
        self.products = read_table(spark, folder, "fda_products")
        self.responses = read_table(spark, folder, "responses")
        self.prices = read_table(spark, folder, "nadac_prices")

    def ndcs_to_products(self) -> DataFrame:
        return t.ndcs_to_products(self.atoms, self.rels, self.attrs)

    def listed(self) -> DataFrame:
        return directory_ops.directory_packages(
            self.packages.where(F.col("directory") == "listed"), self.products.where(F.col("directory") == "listed")
        )


def all_ndc_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """One description row per package code."""
    i = _Inputs(spark, folder)
    latest = r.latest_ndc_assignments(r.ndc_history_flatten(i.responses))
    return catalog.all_ndc_descriptions(i.ndcs_to_products(), latest, i.packages, i.products, i.atoms)


def all_ndcs_to_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources carry each described package code."""
    i = _Inputs(spark, folder)
    history = r.ndc_history_flatten(i.responses)
    descriptions = catalog.all_ndc_descriptions(
        i.ndcs_to_products(), r.latest_ndc_assignments(history), i.packages, i.products, i.atoms
    )
    return catalog.all_ndcs_to_sources(descriptions, history, t.concept_ndcs(i.atoms, i.rels, i.attrs), i.packages)


def products_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Products with names, brand, clinical product, forms and strength."""
    i = _Inputs(spark, folder)
    return catalog.products_mart(
        t.all_products(i.atoms, i.rels), t.product_ingredients(i.atoms, i.rels), i.atoms, i.attrs
    )


def product_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every known name of each prescribable product."""
    i = _Inputs(spark, folder)
    return catalog.product_synonyms(
        i.atoms, t.all_products(i.atoms, i.rels), i.ndcs_to_products(), i.prices, i.packages, i.products
    )


def brand_related_ndcs(spark: SparkSession, folder: str) -> DataFrame:
    """Brand products with every package code of their clinical product."""
    i = _Inputs(spark, folder)
    return catalog.brand_related_ndcs(t.brand_products(i.atoms, i.rels), i.ndcs_to_products(), i.listed())


def product_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Listed packages with an ANDA or NDA application and their terminology product."""
    i = _Inputs(spark, folder)
    return catalog.product_applications(i.listed(), i.ndcs_to_products())
