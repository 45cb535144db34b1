"""Recalls, excipients and substance flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.functions.ndc import ndc_to_11

# A package code written in free text: 1-5, 1-4 and 1-2 digit groups joined
# by dashes, or eleven bare digits, as a whole word.
RECALL_TEXT_NDC = r"\b([0-9]{1,5}-[0-9]{1,4}-[0-9]{1,2}|[0-9]{11})\b"


def recall_ndcs_from_text(recalls: DataFrame) -> DataFrame:
    """Package codes written in recall product descriptions, normalized; invalid ones dropped."""
    tokens = recalls.select(
        "recall_number",
        F.explode(F.regexp_extract_all("product_description", F.lit(RECALL_TEXT_NDC), 1)).alias("token"),
    )
    return (
        tokens.select("recall_number", ndc_to_11("token").alias("ndc11"))
        .where(F.col("ndc11").isNotNull())
        .select("recall_number", "ndc11", F.substring("ndc11", 1, 9).alias("ndc9"))
    )


def recall_ndcs_from_json(recalls: DataFrame) -> DataFrame:
    """Pairs of listed package code and application number of each recall."""
    ndcs = recalls.select("recall_number", "openfda", F.explode(F.col("openfda")["package_ndc"]).alias("ndc"))
    return ndcs.select(
        "recall_number",
        "ndc",
        ndc_to_11("ndc").alias("ndc11"),
        F.explode(F.col("openfda")["application_number"]).alias("app_num"),
    )


def flag_substances(substances: DataFrame, gluten: DataFrame, dyes: DataFrame) -> DataFrame:
    """Registry rows with gluten and dye flags (null, never false, when not listed).

    ``gluten`` and ``dyes`` are lists with a ``unii`` column; adaptive
    execution broadcasts them when they are small.
    """
    g = gluten.select("unii").distinct().withColumn("is_gluten", F.lit(True))
    d = dyes.select("unii").distinct().withColumn("is_dye", F.lit(True))
    out = substances.join(g, "unii", "left").join(d, "unii", "left")
    return out.select(
        "unii",
        "display_name",
        "rxcui",
        "pubchem",
        "rn",
        "ncit",
        "ncbi",
        "dailymed",
        "is_gluten",
        F.when(F.col("is_gluten"), F.lit(1)).alias("gluten_count"),
        "is_dye",
        F.when(F.col("is_dye"), F.lit(1)).alias("dye_count"),
    )


def substances_named(substances: DataFrame, *suffixes: str) -> DataFrame:
    """Registry rows whose display name ends with one of the suffixes (a stand-in lookup list)."""
    cond = F.lit(False)
    for suffix in suffixes:
        cond = cond | F.col("display_name").endswith(suffix)
    return substances.where(cond)


def ndc_excipient_flags(label_substances: DataFrame, flags: DataFrame, ndcs_to_rxcuis: DataFrame) -> DataFrame:
    """Per label product and package code: gluten and dye excipients and their counts."""
    inactive = label_substances.where(F.col("role") == "inactive_ingredient")
    flagged = inactive.join(
        flags.select(F.col("unii").alias("substance_unii"), "is_gluten", "gluten_count", "is_dye", "dye_count"),
        "substance_unii",
        "left",
    )
    per_product = flagged.groupBy("ndc9", "ndc", "product_rxcui", "product_name", "product_tty").agg(
        F.bool_or("is_gluten").alias("has_gluten"),
        F.sum("gluten_count").cast("bigint").alias("gluten_count"),
        F.bool_or("is_dye").alias("has_dye"),
        F.sum("dye_count").cast("bigint").alias("dye_count"),
    )
    codes = ndcs_to_rxcuis.select("ndc11").distinct().withColumn("ndc9", F.substring("ndc11", 1, 9))
    return per_product.join(codes, "ndc9", "left").select(
        "ndc11",
        "ndc9",
        "ndc",
        "product_rxcui",
        "product_name",
        "product_tty",
        "has_gluten",
        "gluten_count",
        "has_dye",
        "dye_count",
    )


def products_to_inactive_ingredients(label_substances: DataFrame, substances: DataFrame, preservatives: DataFrame) -> DataFrame:
    """Label products with each inactive ingredient, its registry entry and a preservative flag."""
    inactive = label_substances.where(F.col("role") == "inactive_ingredient").select(
        "ndc9",
        "ndc",
        "product_rxcui",
        "product_name",
        "product_tty",
        F.col("substance_unii").alias("inactive_ingredient_unii"),
        F.col("substance_rxcui").alias("inactive_ingredient_rxcui"),
        F.col("substance_name").alias("inactive_ingredient_name"),
        F.col("substance_tty").alias("inactive_ingredient_tty"),
        "active",
        "prescribable",
    )
    by_rxcui = substances.select(
        F.col("rxcui").alias("inactive_ingredient_rxcui"), F.col("unii").alias("rxcui_unii")
    ).where(F.col("inactive_ingredient_rxcui").isNotNull())
    registry = substances.select(
        F.col("unii").alias("fda_unii_code"),
        F.col("display_name").alias("fda_unii_display_name"),
        F.col("pubchem").alias("pubchem_id"),
        "rn",
    )
    preservative_rns = preservatives.select("rn").where(F.col("rn").isNotNull()).distinct().withColumn(
        "is_preservative", F.lit(1)
    )
    has_code = F.col("inactive_ingredient_unii").isNotNull() & (F.col("inactive_ingredient_unii") != "NOCODE")
    keyed = inactive.join(by_rxcui, "inactive_ingredient_rxcui", "left").withColumn(
        "lookup_unii", F.when(has_code, F.col("inactive_ingredient_unii")).otherwise(F.col("rxcui_unii"))
    )
    joined = keyed.join(registry, keyed.lookup_unii == registry.fda_unii_code, "left").join(
        preservative_rns, "rn", "left"
    )
    return joined.groupBy(
        "ndc9",
        "ndc",
        "fda_unii_code",
        "fda_unii_display_name",
        "pubchem_id",
        "product_rxcui",
        "product_tty",
        "inactive_ingredient_unii",
        "inactive_ingredient_rxcui",
        "inactive_ingredient_name",
        "inactive_ingredient_tty",
        "active",
        "prescribable",
    ).agg(
        F.max("is_preservative").cast("int").alias("preservative"),
        F.array_join(F.array_sort(F.collect_set("product_name")), " | ").alias("product_name"),
    ).select(
        "ndc9",
        "ndc",
        "fda_unii_code",
        "fda_unii_display_name",
        "pubchem_id",
        "preservative",
        "product_rxcui",
        "product_name",
        "product_tty",
        "inactive_ingredient_unii",
        "inactive_ingredient_rxcui",
        "inactive_ingredient_name",
        "inactive_ingredient_tty",
        "active",
        "prescribable",
    )


def recall_exposure(
    ndcs_to_products: DataFrame,
    product_ingredients: DataFrame,
    recall_text_ndcs: DataFrame,
    recall_json_ndcs: DataFrame,
    label_substances: DataFrame,
    listed: DataFrame,
) -> DataFrame:
    """Every product package code with ingredients, labeler, application and recalls touching it."""
    base = ndcs_to_products.select(
        ndc_to_11("ndc").alias("ndc11"),
        "product_rxcui",
        "product_name",
        "product_tty",
        "clinical_product_rxcui",
        "clinical_product_name",
        "clinical_product_tty",
    ).withColumn("ndc9", F.substring("ndc11", 1, 9))
    actives = product_ingredients.select(
        "clinical_product_rxcui",
        F.col("ingredient_rxcui").alias("active_ingredient_rxcui"),
        F.col("ingredient_name").alias("active_ingredient_name"),
        F.col("ingredient_tty").alias("active_ingredient_tty"),
    )
    recalls = (
        recall_text_ndcs.select("recall_number", "ndc9")
        .unionByName(recall_json_ndcs.select("recall_number", F.substring("ndc11", 1, 9).alias("ndc9")))
        .where(F.col("ndc9").isNotNull())
        .distinct()
    )
    inactive = label_substances.where(F.col("role") == "inactive_ingredient").select(
        "ndc9",
        F.col("substance_unii").alias("inactive_ingredient_unii"),
        F.col("substance_rxcui").alias("inactive_ingredient_rxcui"),
        F.col("substance_name").alias("inactive_ingredient_name"),
        F.col("substance_tty").alias("inactive_ingredient_tty"),
    ).distinct()
    directory = listed.select(
        "ndc11", F.col("labelername").alias("labeler"), F.col("applicationnumber").alias("directory_application")
    ).distinct()
    json_apps = (
        recall_json_ndcs.where(F.col("ndc11").isNotNull())
        .groupBy("ndc11")
        .agg(F.min("app_num").alias("recall_application"))
    )
    out = (
        base.join(actives, "clinical_product_rxcui", "left")
        .join(recalls, "ndc9", "left")
        .join(inactive, "ndc9", "left")
        .join(directory, "ndc11", "left")
        .join(json_apps, "ndc11", "left")
    )
    return out.select(
        "ndc11",
        "ndc9",
        "product_rxcui",
        "product_name",
        "product_tty",
        "clinical_product_rxcui",
        "clinical_product_name",
        "clinical_product_tty",
        "active_ingredient_rxcui",
        "active_ingredient_name",
        "active_ingredient_tty",
        F.coalesce("directory_application", "recall_application").alias("application_number"),
        "labeler",
        "recall_number",
        "inactive_ingredient_unii",
        "inactive_ingredient_rxcui",
        "inactive_ingredient_name",
        "inactive_ingredient_tty",
    ).distinct()


def recalled_price_changes(recall_text_ndcs: DataFrame, recall_json_ndcs: DataFrame, recalls: DataFrame, history: DataFrame) -> DataFrame:
    """Unit price of recalled package codes the day before the recall and now."""
    pairs = (
        recall_text_ndcs.select("recall_number", "ndc11")
        .unionByName(recall_json_ndcs.select("recall_number", "ndc11"))
        .where(F.col("ndc11").isNotNull())
        .distinct()
    )
    dated = recalls.select(
        "recall_number",
        F.try_to_date(
            F.when(F.col("recall_initiation_date").rlike(r"^[0-9]{8}\z"), F.col("recall_initiation_date")),
            "yyyyMMdd",
        ).alias("recall_initiation_date"),
    ).where(F.col("recall_initiation_date").isNotNull()).dropDuplicates(["recall_number"])
    priced = history.select(F.col("ndc").alias("ndc11"), "nadac_per_unit", "start_date", "end_date", "is_last_price")
    # One join with the price intervals; both prices come from one aggregation.
    joined = pairs.join(dated, "recall_number").join(priced, "ndc11")
    day_before = F.date_sub("recall_initiation_date", 1)
    covers = (F.col("start_date") <= day_before) & (F.col("end_date") >= day_before)
    interval = F.struct("start_date", "nadac_per_unit")
    return (
        joined.groupBy("recall_number", "ndc11", "recall_initiation_date")
        .agg(
            F.max(F.when(covers, interval))["nadac_per_unit"].alias("price_before"),
            F.max(F.when(F.col("is_last_price"), interval))["nadac_per_unit"].alias("price_after"),
        )
        .select("recall_number", "ndc11", "recall_initiation_date", "price_before", "price_after")
    )


def supply_risk(
    packages: DataFrame, ndcs_to_products: DataFrame, shortage_items: DataFrame, recalls: DataFrame
) -> DataFrame:
    """For each clinical product, its packages and labelers, and how many are outside shortages and ongoing recalls.

    ``packages`` are the listed packages with ``ndc11`` and ``labelername``.  Labelers
    are the same if their names differ only in case and outer blanks.
    """
    ongoing = recalls.where("status = 'Ongoing'")
    written = recall_ndcs_from_text(ongoing).select("ndc11").union(recall_ndcs_from_json(ongoing).select("ndc11"))
    recalled = written.where("ndc11 IS NOT NULL").distinct().withColumn("recalled", F.lit(True))
    short = shortage_items.where("ndc_type = 'affected' AND ndc_11 IS NOT NULL").select(F.col("ndc_11").alias("ndc11")).distinct()
    products = ndcs_to_products.where("clinical_product_rxcui IS NOT NULL").select(
        ndc_to_11("ndc").alias("ndc11"), "clinical_product_rxcui"
    ).distinct()
    labeler = F.nullif(F.upper(F.trim("labelername")), F.lit(""))
    codes = (
        packages.where("ndc11 IS NOT NULL").select("ndc11", labeler.alias("labeler")).distinct()
        .join(short.withColumn("short", F.lit(True)), "ndc11", "left").join(recalled, "ndc11", "left").join(products, "ndc11")
    )
    free = F.col("short").isNull() & F.col("recalled").isNull()
    count = lambda condition, column: F.count_distinct(F.when(condition, F.col(column)))
    return codes.groupBy("clinical_product_rxcui").agg(
        F.count_distinct("ndc11").alias("package_count"),
        F.count_distinct("labeler").alias("labeler_count"),
        count(F.col("short"), "ndc11").alias("short_count"),
        count(F.col("recalled"), "ndc11").alias("recalled_count"),
        count(free, "ndc11").alias("free_package_count"),
        count(free, "labeler").alias("free_labeler_count"),
    )
