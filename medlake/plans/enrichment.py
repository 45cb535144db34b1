"""Jobs over saved web-service responses: classes, code history, crosswalks and recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medlake.operators import classification as c
from medlake.operators import pricing, safety
from medlake.operators import terminology as t
from medlake.sources import responses as r
from medlake.sources.tables import read_table


def _responses(spark, folder):
    return read_table(spark, folder, "responses")


def class_responses_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Concept and class membership rows of the saved drug-class responses."""
    return r.class_responses_flatten(_responses(spark, folder))


def ndc_history_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Package-code assignment rows of the saved code-history responses."""
    return r.ndc_history_flatten(_responses(spark, folder))


def latest_ndc_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Current concept of each package code from its assignment history."""
    return r.latest_ndc_assignments(r.ndc_history_flatten(_responses(spark, folder)))


def crosswalk_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """MeSH-to-SNOMED crosswalk rows."""
    return r.crosswalk_flatten(_responses(spark, folder))


def bridge_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """The crosswalk extended with ICD-10 codes."""
    responses = _responses(spark, folder)
    return r.bridge_crosswalk(r.crosswalk_flatten(responses), responses)


def ingredient_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Ingredients linked to disease codes."""
    responses = _responses(spark, folder)
    bridge = r.bridge_crosswalk(r.crosswalk_flatten(responses), responses)
    return c.ingredient_crosswalk(r.class_responses_flatten(responses), bridge)


def products_to_diseases(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical products with the diseases their ingredients treat."""
    responses = _responses(spark, folder)
    atoms = read_table(spark, folder, "rxn_atoms")
    rels = read_table(spark, folder, "rxn_rels")
    bridge = r.bridge_crosswalk(r.crosswalk_flatten(responses), responses)
    crosswalk = c.ingredient_crosswalk(r.class_responses_flatten(responses), bridge)
    return c.products_to_diseases(
        t.products_to_precise_ingredients(atoms, rels), t.product_components(atoms, rels), crosswalk
    )


def ndc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Package codes of terminology products with their classes, for every class source."""
    return c.ndc_classes(
        read_table(spark, folder, "rxn_atoms"),
        read_table(spark, folder, "rxn_attrs"),
        r.class_responses_flatten(_responses(spark, folder)),
    )


def atc_to_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with their four upper ATC levels."""
    atc = t.atc_hierarchy(read_table(spark, folder, "rxn_atoms"), read_table(spark, folder, "rxn_attrs"))
    return c.atc_to_products(r.class_responses_flatten(_responses(spark, folder)), atc)


def lookup_worklists(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that need enrichment calls."""
    responses = _responses(spark, folder)
    return c.lookup_worklists(
        read_table(spark, folder, "rxn_atoms"), r.class_responses_flatten(responses), r.crosswalk_flatten(responses)
    )


def recall_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per recall."""
    return r.recall_reports(_responses(spark, folder))


def retail_prices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed retail price."""
    return r.retail_prices(_responses(spark, folder))


def recall_ndcs_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Package codes written in recall descriptions."""
    return safety.recall_ndcs_from_text(r.recall_reports(_responses(spark, folder)))


def recall_ndcs_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """Package codes and application numbers listed in each recall."""
    return safety.recall_ndcs_from_json(r.recall_reports(_responses(spark, folder)))


def recalled_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price of recalled package codes before the recall and now."""
    recalls = r.recall_reports(_responses(spark, folder))
    history = pricing.price_history(read_table(spark, folder, "nadac_prices"))
    return safety.recalled_price_changes(
        safety.recall_ndcs_from_text(recalls), safety.recall_ndcs_from_json(recalls), recalls, history
    )
