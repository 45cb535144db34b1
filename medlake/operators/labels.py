"""Label tables derived from the parsed label documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medlake.functions.ndc import ndc_to_11

LABEL_PAGE = "https://dailymed.nlm.nih.gov/dailymed/drugInfo.cfm?setid="
IMAGE_PAGE = "https://dailymed.nlm.nih.gov/dailymed/image.cfm?name="

# A package code printed in panel text: 4-5, 3-6 and 1-2 digit groups joined by
# a hyphen or an en dash (blanks allowed around it), else 11 or 10 digits.
PANEL_NDC = "[0-9]{4,5}\\s*[-–]\\s*[0-9]{3,6}\\s*[-–]\\s*[0-9]{1,2}|[0-9]{11}|[0-9]{10}"
# A package code in an image file name; the longer group is tried first.
IMAGE_NDC = "(?:[0-9]{5}|[0-9]{4})-[0-9]{3,6}(?:-[0-9]{1,2})?|[0-9]{11}|[0-9]{10}"


def label_headers(extracted: DataFrame) -> DataFrame:
    return extracted.select(
        "zip_file",
        "document_id",
        "set_id",
        "version_number",
        "effective_date",
        "market_status",
        "application_number",
        F.concat(F.lit(LABEL_PAGE), F.col("set_id")).alias("label_url"),
    )


def label_ndcs(extracted: DataFrame) -> DataFrame:
    codes = extracted.select("document_id", "set_id", F.explode("ndcs").alias("ndc"))
    return codes.select("document_id", "set_id", "ndc", ndc_to_11("ndc").alias("ndc11"))


def label_interactions(extracted: DataFrame) -> DataFrame:
    return extracted.select("document_id", "set_id", "interaction_text")


def label_organizations(extracted: DataFrame) -> DataFrame:
    orgs = extracted.select("document_id", "set_id", "version_number", F.explode("organizations").alias("o"))
    acts = orgs.select(
        "document_id",
        "set_id",
        "version_number",
        F.col("o.dun").alias("dun"),
        F.col("o.org_name").alias("org_name"),
        F.col("o.org_type").alias("org_type"),
        F.explode_outer("o.activities").alias("a"),
    )
    return acts.select(
        "document_id",
        "set_id",
        "version_number",
        "dun",
        "org_name",
        "org_type",
        F.col("a.activity").alias("activity"),
        F.explode_outer("a.items").alias("item"),
    )


def label_organization_text(extracted: DataFrame) -> DataFrame:
    """Longest manufacturer statement per label archive (ties: greatest text)."""
    texts = extracted.select("zip_file", "set_id", F.explode("organization_texts").alias("organization_text"))
    best = texts.groupBy("zip_file").agg(
        F.max(F.struct(F.length("organization_text").alias("n"), "organization_text", "set_id")).alias("b")
    )
    return best.select("zip_file", F.col("b.set_id").alias("set_id"), F.col("b.organization_text").alias("organization_text"))


def label_organization_metrics(headers: DataFrame, organizations: DataFrame, texts: DataFrame) -> DataFrame:
    """Per label set and market status: organization counts by type and statement presence."""
    orgs = organizations.select("set_id", "dun", "org_name", "org_type").distinct()
    counts = orgs.groupBy("set_id").agg(
        *[
            F.count(F.when(F.col("org_type") == kind, F.lit(1))).alias(f"{kind.lower()}_count")
            for kind in ("Functioner", "Labeler", "Repacker")
        ]
    )
    statements = texts.select("set_id").distinct().withColumn("has_text", F.lit(True))
    sets = headers.select("set_id", "market_status").distinct()
    out = sets.join(counts, "set_id", "left").join(statements, "set_id", "left")
    f = F.coalesce("functioner_count", F.lit(0)).cast("bigint")
    l = F.coalesce("labeler_count", F.lit(0)).cast("bigint")
    r = F.coalesce("repacker_count", F.lit(0)).cast("bigint")
    return out.select(
        "set_id",
        "market_status",
        f.alias("functioner_count"),
        l.alias("labeler_count"),
        r.alias("repacker_count"),
        F.when(F.col("has_text"), F.lit("Yes")).otherwise(F.lit("")).alias("organization_text"),
        F.when((l == 1) & (f == 0), F.lit("yes")).otherwise(F.lit("")).alias("labeler_only"),
        (f + l + r).alias("count"),
    )


def _panels(extracted: DataFrame) -> DataFrame:
    return extracted.select("document_id", "set_id", F.posexplode("panels").alias("p", "panel")).select(
        "document_id",
        "set_id",
        (F.col("p") + 1).cast("int").alias("panel_line"),
        F.col("panel.id").alias("panel_id"),
        F.col("panel.text").alias("panel_text"),
        F.col("panel.media").alias("media"),
    )


def label_panel_images(extracted: DataFrame) -> DataFrame:
    panels = _panels(extracted)
    return panels.select(
        "document_id", "set_id", "panel_line", "panel_id", "panel_text", F.posexplode("media").alias("r", "m")
    ).select(
        "document_id",
        "set_id",
        "panel_line",
        "panel_id",
        "panel_text",
        F.col("m.image_id").alias("image_id"),
        F.col("m.image").alias("image"),
        (F.col("r") + 1).cast("int").alias("image_rank"),
    )


def label_panel_ndcs(extracted: DataFrame) -> DataFrame:
    """Package codes printed in panel text that some label lists, ranked in text order per panel."""
    panels = _panels(extracted)
    found = panels.select(
        "document_id",
        "set_id",
        "panel_line",
        F.posexplode(F.regexp_extract_all("panel_text", F.lit(PANEL_NDC), 0)).alias("pos", "raw"),
    )
    cleaned = found.withColumn("ndc", F.translate(F.regexp_replace("raw", "\\s", ""), "–", "-"))
    listed = extracted.select(F.explode("ndcs").alias("ndc")).distinct()
    kept = cleaned.join(listed, "ndc", "left_semi")
    rank = F.row_number().over(Window.partitionBy("document_id", "panel_line").orderBy("pos"))
    return kept.select("document_id", "set_id", "panel_line", "ndc", rank.cast("int").alias("ndc_rank"))


def images_by_position(extracted: DataFrame) -> DataFrame:
    """The image of rank n in a panel with the valid panel code of rank n."""
    images = label_panel_images(extracted)
    panel_codes = label_panel_ndcs(extracted)
    return images.join(
        panel_codes,
        (images.document_id == panel_codes.document_id)
        & (images.panel_line == panel_codes.panel_line)
        & (images.image_rank == panel_codes.ndc_rank),
    ).select(images.document_id, images.set_id, images.panel_line, "image_rank", "ndc", "image")


def images_by_filename(extracted: DataFrame) -> DataFrame:
    """(set_id, ndc, image): a package code written in the image file name that
    normalizes to the 11-digit form of a code listed in a label of the same set."""
    images = label_panel_images(extracted)
    named = images.select("set_id", "image", F.explode(F.regexp_extract_all("image", F.lit(IMAGE_NDC), 0)).alias("token"))
    named = named.withColumn("ndc11", ndc_to_11("token")).where(F.col("ndc11").isNotNull())
    codes = label_ndcs(extracted).select("set_id", "ndc", F.col("ndc11").alias("label_ndc11")).where(
        F.col("label_ndc11").isNotNull()
    )
    return named.join(codes, (named.set_id == codes.set_id) & (named.ndc11 == codes.label_ndc11)).select(
        named.set_id, codes.ndc, F.col("image")
    )


def ndcs_to_label_images(extracted: DataFrame) -> DataFrame:
    """Label images linked to package codes by panel position or by the code in the file name."""
    pairs = images_by_position(extracted).select("set_id", "ndc", "image").unionByName(images_by_filename(extracted)).distinct()
    return pairs.select(
        "set_id",
        "ndc",
        ndc_to_11("ndc").alias("ndc11"),
        F.concat(F.lit(IMAGE_PAGE), F.col("image"), F.lit("&setid="), F.col("set_id")).alias("image_url"),
        F.col("image").alias("image_file"),
        F.concat(F.lit(LABEL_PAGE), F.col("set_id")).alias("dailymed_spl_url"),
    )
