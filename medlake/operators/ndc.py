"""Package-code operators over the drug directories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.functions.ndc import (
    NDC_TARGETS,
    gs1_company_prefix_of,
    gtin12_of,
    gtin14_of,
    ndc10_of,
    ndc_format,
    ndc_in_format,
    ndc_to_11,
)
from medlake.session import write_checkpoint


def classify_ndcs(packages: DataFrame) -> DataFrame:
    """One row per distinct written package code (null included) with its layout name."""
    codes = packages.select(F.col("ndcpackagecode").alias("ndc")).distinct()
    return codes.select("ndc", ndc_format("ndc").alias("ndc_format"))


def normalize_ndcs(packages: DataFrame) -> DataFrame:
    """One row per distinct written package code (null included) with its 11-digit form."""
    codes = packages.select(F.col("ndcpackagecode").alias("ndc")).distinct()
    return codes.select("ndc", ndc_to_11("ndc").alias("ndc11"))


def convert_ndcs(packages: DataFrame) -> DataFrame:
    """Each distinct valid 11-digit code written in each of the five standard layouts."""
    codes = (
        packages.select(ndc_to_11("ndcpackagecode").alias("ndc11"))
        .where(F.col("ndc11").isNotNull())
        .distinct()
    )
    layouts = F.array(
        *[
            F.struct(F.lit(name).alias("target_format"), ndc_in_format("ndc11", name).alias("ndc"))
            for name, _, _ in NDC_TARGETS
        ]
    )
    return codes.select("ndc11", F.inline(layouts))


def gtins(packages: DataFrame) -> DataFrame:
    """Trade item numbers (GTIN-14, GTIN-12) and GS1 company prefix of each valid code."""
    codes = (
        packages.select(F.col("ndcpackagecode").alias("ndc"))
        .distinct()
        .select("ndc", ndc_to_11("ndc").alias("ndc11"))
        .where(F.col("ndc11").isNotNull())
        .withColumn("ndc10", ndc10_of("ndc"))
    )
    return codes.select(
        "ndc",
        "ndc11",
        "ndc10",
        gtin14_of("ndc10").alias("gtin14"),
        gtin12_of("ndc10").alias("gtin12"),
        gs1_company_prefix_of("ndc", "ndc10").alias("gs1_company_prefix"),
    )


# A package code written inside a description: three digit groups joined by dashes.
NDC_TOKEN = r"[0-9]+-[0-9]+-[0-9]+"


def ndc_associations(packages: DataFrame) -> DataFrame:
    """Every package code mentioned in each package description, in text order."""
    pairs = (
        packages.where(F.col("packagedescription").isNotNull())
        .select(F.col("ndcpackagecode").alias("outer_ndc"), "packagedescription")
        .distinct()
    )
    tokens = pairs.select(
        "outer_ndc",
        "packagedescription",
        F.posexplode(F.regexp_extract_all("packagedescription", F.lit(NDC_TOKEN), 0)).alias("pos", "ndc"),
    )
    return tokens.select(
        "outer_ndc",
        ndc_to_11("outer_ndc").alias("outer_ndc11"),
        (F.col("pos") + 1).cast("int").alias("ndc_line"),
        "ndc",
        ndc_to_11("ndc").alias("ndc11"),
        "packagedescription",
    )


def package_containment_closure(associations: DataFrame) -> DataFrame:
    """All (outer, inner) package pairs reachable through containment edges, with the shortest depth.

    Breadth-first expansion: each round extends the newest pairs by one edge
    and keeps only pairs not seen before, so cycles end.  Each round's result
    is checkpointed to the shared checkpoint folder, keeping the plan small and
    letting a lost executor recompute only the last round.
    """
    edges = (
        associations.where(
            F.col("outer_ndc11").isNotNull()
            & F.col("ndc11").isNotNull()
            & (F.col("outer_ndc11") != F.col("ndc11"))
        )
        .select(F.col("outer_ndc11").alias("src"), F.col("ndc11").alias("dst"))
        .distinct()
    )
    edges = write_checkpoint(edges)
    reached = write_checkpoint(
        edges.select(F.col("src").alias("outer_ndc11"), F.col("dst").alias("inner_ndc11"), F.lit(1).alias("depth"))
    )
    frontier = reached
    depth = 1
    while True:
        depth += 1
        step = (
            frontier.alias("f")
            .join(edges.alias("e"), F.col("f.inner_ndc11") == F.col("e.src"))
            .select(F.col("f.outer_ndc11"), F.col("e.dst").alias("inner_ndc11"))
            .distinct()
        )
        new = write_checkpoint(
            step.join(reached, ["outer_ndc11", "inner_ndc11"], "left_anti").withColumn("depth", F.lit(depth))
        )
        if new.isEmpty():
            break
        reached = write_checkpoint(reached.unionByName(new))
        frontier = new
    return reached.select("outer_ndc11", "inner_ndc11", F.col("depth").cast("int"))
