"""Jobs over the acquisition-cost survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators import name_matching, packaging, pricing
from medlake.operators import price_index as levels
from medlake.session import write_checkpoint
from medlake.sources.tables import read_table


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "nadac_prices")


def price_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated weekly survey lines."""
    return pricing.price_snapshots(_prices(spark, folder))


def release_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fields of each release date."""
    return pricing.release_calendar(_prices(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price intervals per package code."""
    return pricing.price_history(_prices(spark, folder))


def current_pack_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Current cost of one package of each listed drug, and its last unit-price move."""
    listed = read_table(spark, folder, "fda_packages").where(F.col("directory") == "listed")
    sizes = packaging.pack_size(listed)
    history = pricing.price_history(_prices(spark, folder))
    return pricing.current_pack_cost(sizes, history)


def _ndcs_to_products(spark: SparkSession, folder: str) -> DataFrame:
    from medlake.operators import terminology

    return terminology.ndcs_to_products(
        read_table(spark, folder, "rxn_atoms"), read_table(spark, folder, "rxn_rels"), read_table(spark, folder, "rxn_attrs")
    )


def enrich_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price intervals with product, brand-or-generic, current-release and recency flags."""
    prices = _prices(spark, folder)
    return pricing.enrich_prices(pricing.price_history(prices), prices, _ndcs_to_products(spark, folder))


def current_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Current acquisition cost of each package code."""
    return pricing.current_prices(enrich_prices(spark, folder))


def _retail(spark: SparkSession, folder: str) -> DataFrame:
    from medlake.sources.responses import retail_prices

    return retail_prices(read_table(spark, folder, "responses"))


def pack_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Current unit and pack prices from the survey and the retail list."""
    sizes = packaging.pack_size(read_table(spark, folder, "fda_packages"))
    return pricing.pack_pricing(current_prices(spark, folder), _retail(spark, folder), sizes)


def pack_pricing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every survey interval with its pack price, plus retail prices."""
    sizes = packaging.pack_size(read_table(spark, folder, "fda_packages"))
    return pricing.pack_pricing_history(pricing.price_history(_prices(spark, folder)), _retail(spark, folder), sizes)


def validate_price_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Survey lines that break a load rule, with the rule."""
    return pricing.validate_price_snapshots(_prices(spark, folder))


def approx_distinct_ndcs_by_labeler(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct package codes per labeler."""
    return pricing.approx_distinct_ndcs_by_labeler(_prices(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of current unit prices."""
    prices = _prices(spark, folder)
    current = pricing.price_history(prices).where("is_last_price")
    return pricing.approx_price_quantiles(current, prices)


def price_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How each package code's unit price moved over its history."""
    return pricing.price_change_summary(pricing.price_history(_prices(spark, folder)))


def price_trends_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly unit prices of each clinical product across its package codes."""
    return pricing.price_trends_by_product(pricing.price_history(_prices(spark, folder)), _ndcs_to_products(spark, folder))


def generic_savings(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest generic of each brand package priced now, and what switching saves."""
    return pricing.generic_savings(enrich_prices(spark, folder))


def shortage_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """Packages that can stand in for those in shortage, with their current price."""
    from medlake.sources.pages import shortage_ndcs

    # the pages are parsed once for the three uses of their items
    items = write_checkpoint(shortage_ndcs(read_table(spark, folder, "responses")).select("detail_url", "ndc_11", "ndc_type"))
    return pricing.shortage_alternatives(items, _ndcs_to_products(spark, folder), current_prices(spark, folder))


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price index of brand, generic and unknown drugs."""
    return levels.price_index(enrich_prices(spark, folder))


def daily_dose_costs(spark: SparkSession, folder: str) -> DataFrame:
    """What one defined daily dose of each single-ingredient drug costs now."""
    from medlake.plans import pages, terminology

    return levels.daily_dose_costs(
        enrich_prices(spark, folder), terminology.product_hierarchy(spark, folder), pages.ingredient_ddd(spark, folder)
    )


def match_unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """For each priced code that the terminology does not know, the product with the most similar name."""
    from medlake.operators import terminology

    atoms = read_table(spark, folder, "rxn_atoms")
    products = terminology.all_products(atoms, read_table(spark, folder, "rxn_rels")).select("rxcui")
    names = atoms.where("sab = 'RXNORM'").join(products, "rxcui", "left_semi").select(F.col("rxcui").alias("product_rxcui"), F.col("str").alias("name"))
    return name_matching.match_unmapped_codes(current_prices(spark, folder), names)
