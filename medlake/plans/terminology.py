"""Jobs over a terminology release (atoms, relations, attributes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators import terminology as t
from medlake.sources.tables import read_table


def _atoms(spark, folder):
    return read_table(spark, folder, "rxn_atoms")


def _rels(spark, folder):
    return read_table(spark, folder, "rxn_rels")


def _attrs(spark, folder):
    return read_table(spark, folder, "rxn_attrs")


def concepts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Concept lists by kind."""
    return t.concepts_by_type(_atoms(spark, folder))


def brand_products(spark: SparkSession, folder: str) -> DataFrame:
    """Branded products with their clinical product."""
    return t.brand_products(_atoms(spark, folder), _rels(spark, folder))


def all_products(spark: SparkSession, folder: str) -> DataFrame:
    """All product concepts with their clinical product."""
    return t.all_products(_atoms(spark, folder), _rels(spark, folder))


def product_component_links(spark: SparkSession, folder: str) -> DataFrame:
    """Products linked to their components."""
    return t.product_component_links(_atoms(spark, folder), _rels(spark, folder))


def clinical_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical drugs with ingredient, dose form and ingredient form."""
    return t.clinical_components(_atoms(spark, folder), _rels(spark, folder))


def brand_components(spark: SparkSession, folder: str) -> DataFrame:
    """Branded drug components with clinical component and brand name."""
    return t.brand_components(_atoms(spark, folder), _rels(spark, folder))


def brands(spark: SparkSession, folder: str) -> DataFrame:
    """Brand names in use with their ingredient."""
    return t.brands(_atoms(spark, folder), _rels(spark, folder))


def ingredient_components(spark: SparkSession, folder: str) -> DataFrame:
    """Ingredients split into component ingredients."""
    return t.ingredient_components(_atoms(spark, folder), _rels(spark, folder))


def ingredient_strengths(spark: SparkSession, folder: str) -> DataFrame:
    """Strength values of ingredient-strength concepts."""
    return t.ingredient_strengths(_atoms(spark, folder), _attrs(spark, folder))


def ingredient_strength_links(spark: SparkSession, folder: str) -> DataFrame:
    """Ingredient strengths linked to clinical drugs and ingredient components."""
    return t.ingredient_strength_links(_atoms(spark, folder), _rels(spark, folder))


def precise_ingredient_links(spark: SparkSession, folder: str) -> DataFrame:
    """Ingredient strengths linked to precise ingredients."""
    return t.precise_ingredient_links(_atoms(spark, folder), _rels(spark, folder))


def dose_form_group_links(spark: SparkSession, folder: str) -> DataFrame:
    """Dose forms linked to dose form groups."""
    return t.dose_form_group_links(_atoms(spark, folder), _rels(spark, folder))


def ndc_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Package-code attributes of the terminology, normalized."""
    return t.ndc_attributes(_attrs(spark, folder))


def concept_ndcs(spark: SparkSession, folder: str) -> DataFrame:
    """Terminology package codes on product atoms."""
    return t.concept_ndcs(_atoms(spark, folder), _rels(spark, folder), _attrs(spark, folder))


def ndcs_to_products(spark: SparkSession, folder: str) -> DataFrame:
    """Package codes mapped to product and clinical product."""
    return t.ndcs_to_products(_atoms(spark, folder), _rels(spark, folder), _attrs(spark, folder))


def all_ndcs_to_rxcuis(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized package code and product concept pairs."""
    return t.all_ndcs_to_rxcuis(_atoms(spark, folder), _attrs(spark, folder))


def product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical products down to precise ingredients."""
    return t.product_hierarchy(_atoms(spark, folder), _rels(spark, folder), _attrs(spark, folder))


def product_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical products with their components and ingredients as joined text."""
    return t.product_ingredients(_atoms(spark, folder), _rels(spark, folder))


def clinical_products_to_ndcs(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical product hierarchy rows with package codes and brand ids."""
    return t.clinical_products_to_ndcs(_atoms(spark, folder), _rels(spark, folder), _attrs(spark, folder))


def hcpcs_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with J procedure codes."""
    return t.hcpcs_products(_atoms(spark, folder), _attrs(spark, folder))


def label_substances(spark: SparkSession, folder: str) -> DataFrame:
    """Label products with active ingredients, moieties or inactive ingredients."""
    return t.label_substances(_atoms(spark, folder), _rels(spark, folder))


def atc_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Five-level classification of each level-5 class atom."""
    return t.atc_hierarchy(_atoms(spark, folder), _attrs(spark, folder))


def display_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Display name, synonyms and strength of each current display term."""
    terms = read_table(spark, folder, "rxterms")
    # a name's synonym is missing on some of its rows
    synonyms = t.display_names(terms).groupBy("name").agg(F.array_sort(F.collect_set("synonyms")).alias("synonyms"))
    return t.display_strengths(terms).join(synonyms, "name").select("rxcui", "name", "synonyms", "strength")
