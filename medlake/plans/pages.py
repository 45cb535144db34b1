"""Jobs over saved HTML pages: classification pages and drug shortages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators import classification as c
from medlake.operators import pricing
from medlake.operators import terminology as t
from medlake.sources import pages
from medlake.sources.tables import read_table


def _responses(spark, folder):
    return read_table(spark, folder, "responses")


def atc_children_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Classification codes and names from the saved class index pages."""
    return pages.atc_children_from_pages(_responses(spark, folder))


def ddd_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Defined daily doses from the saved class pages."""
    return pages.ddd_from_pages(_responses(spark, folder))


def ingredient_ddd(spark: SparkSession, folder: str) -> DataFrame:
    """Daily doses attached to classification atoms."""
    return c.ingredient_ddd(pages.ddd_from_pages(_responses(spark, folder)), read_table(spark, folder, "rxn_atoms"))


def product_ddd(spark: SparkSession, folder: str) -> DataFrame:
    """Daily doses of clinical products for allowed route and dose-form pairs."""
    atoms = read_table(spark, folder, "rxn_atoms")
    hierarchy = t.with_ingredient_names(t.products_to_ingredients(atoms, read_table(spark, folder, "rxn_rels")), atoms)
    doses = c.ingredient_ddd(pages.ddd_from_pages(_responses(spark, folder)), atoms)
    route_forms = spark.createDataFrame(c.ROUTE_DOSE_FORMS, "route string, form string")
    return c.product_ddd(hierarchy, doses, route_forms)


def current_shortages(spark: SparkSession, folder: str) -> DataFrame:
    """Current drug shortages with dates and text lists."""
    return pages.current_shortages(_responses(spark, folder))


def shortage_ndcs(spark: SparkSession, folder: str) -> DataFrame:
    """Affected and available products of each shortage."""
    return pages.shortage_ndcs(_responses(spark, folder))


def shortage_products_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Products named in current shortages with their current acquisition cost."""
    items = pages.shortage_ndcs(_responses(spark, folder)).where(F.col("ndc_11").isNotNull())
    current = pricing.price_history(read_table(spark, folder, "nadac_prices")).where("is_last_price").select(
        F.col("ndc").alias("ndc_11"), "nadac_per_unit", "pricing_unit", "start_date"
    )
    return items.join(current, "ndc_11").select(
        "id", "detail_url", "product", "ndc_11", "ndc_type", "nadac_per_unit", "pricing_unit", "start_date"
    )
