"""Jobs over product label documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions.ndc import ndc_to_11
from medlake.operators import interactions, label_versions, terminology
from medlake.operators import labels as ops
from medlake.session import write_checkpoint
from medlake.sources import labels as src
from medlake.sources.tables import read_table


def _extracted(spark: SparkSession, folder: str, shared: bool = False) -> DataFrame:
    """Parsed label documents.  With ``shared`` the parse is written once to the
    checkpoint folder, for jobs that read the parsed documents several times
    (Python parsing is the costly step; the plan would otherwise repeat it)."""
    extracted = src.extract_labels(read_table(spark, folder, "spl_labels"))
    return write_checkpoint(extracted) if shared else extracted


def extract_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One nested row per label document."""
    return _extracted(spark, folder)


def label_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header of each label document with its public label address."""
    return ops.label_headers(_extracted(spark, folder))


def label_ndcs(spark: SparkSession, folder: str) -> DataFrame:
    """Packaged codes listed in each label."""
    return ops.label_ndcs(_extracted(spark, folder))


def label_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Drug interaction text of each label."""
    return ops.label_interactions(_extracted(spark, folder))


def label_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations, activities and items named in labels."""
    return ops.label_organizations(_extracted(spark, folder))


def label_organization_text(spark: SparkSession, folder: str) -> DataFrame:
    """Longest manufacturer statement per label archive."""
    return ops.label_organization_text(_extracted(spark, folder))


def label_organization_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Organization counts per label set and market status."""
    extracted = _extracted(spark, folder, shared=True)
    return ops.label_organization_metrics(
        ops.label_headers(extracted), ops.label_organizations(extracted), ops.label_organization_text(extracted)
    )


def label_panel_images(spark: SparkSession, folder: str) -> DataFrame:
    """Package panels with their images in document order."""
    return ops.label_panel_images(_extracted(spark, folder))


def label_panel_ndcs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid package codes printed in panel text."""
    return ops.label_panel_ndcs(_extracted(spark, folder, shared=True))


def ndcs_to_label_images(spark: SparkSession, folder: str) -> DataFrame:
    """Label images linked to package codes."""
    return ops.ndcs_to_label_images(_extracted(spark, folder, shared=True))


def ingest_label_archives(spark: SparkSession, archive_path: str, table_path: str, mismatch_path: str) -> DataFrame:
    """Unpack daily label archives, parse each new document once and append it to the label table.

    A document is new when its file name is not yet in the table, so a rerun
    after a stop adds every document exactly once.  Documents whose set id
    differs from the one named by their archive, or that cannot be parsed, are
    written to ``mismatch_path`` instead, once and with the reason in
    ``parse_error``.  Returns the ingested documents of the table.
    """
    from medlake.sources.archives import unpack_archives
    from medlake.streaming.tables import read_or_empty

    members = unpack_archives(spark, archive_path, "*.xml").select(
        F.col("container").alias("zip_file"),
        F.element_at(F.split("member", "/"), -1).alias("xml_file"),
        F.col("content").alias("xml_content"),
    )
    known = [read_or_empty(spark, path, src.PARSED_SCHEMA).select("xml_file") for path in (table_path, mismatch_path)]
    fresh = write_checkpoint(src.parse_labels(members.join(known[0].union(known[1]), "xml_file", "left_anti")))
    matching = F.coalesce(F.col("parse_error").isNull() & (F.col("set_id") == F.col("archive_set_id")), F.lit(False))
    fresh.where(~matching).write.mode("append").parquet(mismatch_path)
    fresh.where(matching).write.mode("append").parquet(table_path)
    table = spark.read.parquet(table_path)
    return table.select(
        "zip_file",
        F.col("archive_set_id").alias("set_id"),
        "xml_file",
        "document_id",
        "version_number",
        F.size("ndcs").cast("int").alias("n_ndcs"),
        F.size("panels").cast("int").alias("n_panels"),
    )


def images_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Label images matched to package codes by their rank within the same panel."""
    return ops.images_by_position(_extracted(spark, folder, shared=True))


def _with_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed documents of the label table and of those that arrived since, each once."""
    return src.extract_labels(read_table(spark, folder, "spl_labels").unionByName(read_table(spark, folder, "spl_updates")))


def label_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Packages added or withdrawn and interaction text reworded from each label version to the next."""
    return label_versions.label_changes(_with_updates(spark, folder))


def drug_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of ingredients where current labels of the one name the other in their interaction text."""
    atoms, rels, attrs = [read_table(spark, folder, name) for name in ("rxn_atoms", "rxn_rels", "rxn_attrs")]
    parsed = _with_updates(spark, folder).select("set_id", "document_id", "version_number", "effective_date", "interaction_text", "ndcs")
    labels = write_checkpoint(label_versions.newest_labels(parsed))  # read for its packages and twice for its texts
    labels = labels.withColumn("ndcs", F.transform("ndcs", ndc_to_11))
    ingredients = terminology.ndc_ingredients(atoms, rels, attrs)
    names = terminology.concepts(atoms, "IN").select(F.col("rxcui").alias("concept_id"), "name")
    return interactions.drug_interactions(labels, ingredients, names)
