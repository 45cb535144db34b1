"""Jobs over the drug directories: package codes and package descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medlake.operators import directory as directory_ops
from medlake.operators import ndc, packaging
from medlake.sources.tables import read_table


def _packages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fda_packages")


def classify_ndcs(spark: SparkSession, folder: str) -> DataFrame:
    """Layout of every written package code of the directories."""
    return ndc.classify_ndcs(_packages(spark, folder))


def normalize_ndcs(spark: SparkSession, folder: str) -> DataFrame:
    """11-digit form of every written package code of the directories."""
    return ndc.normalize_ndcs(_packages(spark, folder))


def convert_ndcs(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid code in each of the five standard layouts."""
    return ndc.convert_ndcs(_packages(spark, folder))


def gtins(spark: SparkSession, folder: str) -> DataFrame:
    """Trade item numbers of every valid package code."""
    return ndc.gtins(_packages(spark, folder))


def ndc_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Package codes mentioned inside each package description."""
    return ndc.ndc_associations(_packages(spark, folder))


def package_containment_closure(spark: SparkSession, folder: str) -> DataFrame:
    """All packages contained in each package, with the shortest nesting depth."""
    return ndc.package_containment_closure(ndc.ndc_associations(_packages(spark, folder)))


def packaging_components(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed components of every package description."""
    return packaging.packaging_components(_packages(spark, folder))


def packaging_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Parts of kit components."""
    return packaging.packaging_parts(packaging.packaging_components(_packages(spark, folder)))


def packaging_subparts(spark: SparkSession, folder: str) -> DataFrame:
    """Subparts of kit parts that hold several packages."""
    components = packaging.packaging_components(_packages(spark, folder))
    return packaging.packaging_subparts(packaging.packaging_parts(components))


def pack_size(spark: SparkSession, folder: str) -> DataFrame:
    """Outermost container, units per package and innermost unit."""
    return packaging.pack_size(_packages(spark, folder))


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fda_products")


def product_substances(spark: SparkSession, folder: str) -> DataFrame:
    """Active substances of each product line, one row per position of the parallel lists."""
    return directory_ops.product_substances(_products(spark, folder))


def product_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered pharmacologic classes of each product line."""
    return directory_ops.product_classes(_products(spark, folder))


def refresh_fda_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Package-level table of the three directories with normalized codes."""
    return directory_ops.directory_packages(_packages(spark, folder), _products(spark, folder))


def therapeutic_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """Therapeutic-equivalence code of each listed package, from the approved-products list."""
    listed = refresh_fda_directory(spark, folder).where("directory = 'listed'")
    return directory_ops.therapeutic_equivalence(listed, read_table(spark, folder, "orange_book")).distinct()
