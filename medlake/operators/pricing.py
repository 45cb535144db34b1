"""Acquisition-cost survey: snapshots, price intervals and pack prices.

The survey re-sends every package code's price each week, so a single code can
hold a large share of all lines.  Every operator therefore reduces lines with a
partial (map-side) aggregation on (code, price, unit, effective date) before
anything is partitioned by code alone; windows per code only ever see the few
distinct price intervals of that code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PRICE = "decimal(12,5)"
CHANGE = "decimal(13,5)"
PERCENT = "decimal(18,6)"
PACK_COST = "decimal(38,13)"

SNAPSHOT_COLUMNS = [
    "ndc_description",
    "ndc",
    "nadac_per_unit",
    "effective_date",
    "pricing_unit",
    "pharmacy_type_indicator",
    "otc",
    "explanation_code",
    "classification_for_rate_setting",
    "corresponding_generic_drug_nadac_per_unit",
    "corresponding_generic_drug_effective_date",
    "as_of_date",
]

# Survey lines that one task compares; they take about 300 bytes each.
LINES_COMPARED_AT_ONCE = 250_000

# Day on which the weekly survey is released.
SURVEY_WEEKDAY = "Wednesday"
DEFAULT_TODAY = dt.date(2026, 1, 5)


def typed_snapshots(prices: DataFrame) -> DataFrame:
    """Cast raw survey lines to their declared types (free text with try_cast)."""
    return prices.select(
        F.col("ndc_description").cast("string"),
        F.col("ndc").cast("string"),
        F.col("nadac_per_unit").cast(PRICE),
        F.col("effective_date").cast("date"),
        F.col("pricing_unit").cast("string"),
        F.col("pharmacy_type_indicator").cast("string"),
        F.col("otc").cast("string"),
        F.col("explanation_code").cast("string"),
        F.col("classification_for_rate_setting").cast("string"),
        F.col("corresponding_generic_drug_nadac_per_unit").cast("string").try_cast(PRICE).alias(
            "corresponding_generic_drug_nadac_per_unit"
        ),
        F.col("corresponding_generic_drug_effective_date").cast("date"),
        F.col("as_of_date").cast("date"),
    )


def price_snapshots(prices: DataFrame) -> DataFrame:
    """Typed survey lines, exact repeats collapsed.

    Few lines repeat exactly, so a task has to hold nearly all lines it compares.
    Large surveys are therefore spread over more tasks before they are compared.
    """
    lines = typed_snapshots(prices)
    tasks = prices.count() // LINES_COMPARED_AT_ONCE
    return (lines.repartition(tasks + 1, *lines.columns) if tasks else lines).distinct()


def release_calendar(prices: DataFrame, weekday: str = SURVEY_WEEKDAY) -> DataFrame:
    """Calendar fields of each release date: survey weekday on or before it,
    quarter, quarter start, previous month start and year-month code."""
    days = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    target = days.index(weekday) + 1  # dayofweek: Sunday = 1
    dates = prices.select(F.col("as_of_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    back = (F.dayofweek("date") - F.lit(target) + F.lit(7)) % 7
    return dates.select(
        "date",
        F.date_sub("date", back).alias("release_date"),
        F.quarter("date").cast("int").alias("quarter"),
        F.trunc("date", "quarter").alias("quarter_start"),
        F.add_months(F.trunc("date", "month"), -1).alias("previous_month_start"),
        F.date_format("date", "yyyyMM").alias("month_code"),
    )


def price_intervals(prices: DataFrame) -> DataFrame:
    """Distinct (ndc, price, unit, effective date) with the last release that carried it.

    A partial aggregation: each task first reduces its own lines, so the
    repeated weekly lines of a hot code never travel through the shuffle.
    ``latest`` keeps the newest line's description, used to name the code; of equally
    new ones the lowest.
    """
    valid = prices.where(
        F.col("ndc").isNotNull()
        & F.col("nadac_per_unit").isNotNull()
        & F.col("effective_date").isNotNull()
        & F.col("as_of_date").isNotNull()
    )
    # Grouped by description first, so the pass over all lines keeps only a date per group.
    interval = ["ndc", "nadac_per_unit", "pricing_unit", "effective_date"]
    described = valid.groupBy(*interval, "ndc_description").agg(F.max("as_of_date").alias("as_of_date"))
    return described.groupBy(*interval).agg(
        F.max("as_of_date").alias("last_seen"),
        F.min(F.struct((-F.unix_date("as_of_date")).alias("age"), "ndc_description")).alias("latest"),
    )


def price_history(prices: DataFrame) -> DataFrame:
    """Non-overlapping price intervals per package code.

    The newest line of a code (latest release, then later effective date, then
    higher price) names it and sets a cutoff: prices effective after it were
    retracted.  Intervals run from their effective date to the day before the
    next one; the last runs to its last release plus six days.  Changes compare
    with the previous interval; first and last flags follow when each interval
    was last seen.
    """
    return history_from_intervals(price_intervals(prices))


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Combine partial interval aggregates (the merge is idempotent: extremes of extremes)."""
    return intervals.groupBy("ndc", "nadac_per_unit", "pricing_unit", "effective_date").agg(
        F.max("last_seen").alias("last_seen"), F.min("latest").alias("latest")
    )


def history_from_intervals(intervals: DataFrame) -> DataFrame:
    """Price history from interval aggregates (see ``price_history``)."""
    per_code = Window.partitionBy("ndc")
    # latest release, then later effective date, higher price and lowest description
    newest = F.min(
        F.struct(
            -F.unix_date("last_seen"),
            -F.unix_date("effective_date"),
            -F.col("nadac_per_unit"),
            F.col("latest.ndc_description").alias("description"),
            "effective_date",
        )
    ).over(per_code)
    kept = (
        intervals.withColumn("newest", newest)
        .where(F.col("effective_date") <= F.col("newest.effective_date"))
        .select(
            "ndc",
            F.col("newest.description").alias("nadac_description"),
            F.col("nadac_per_unit").cast(PRICE).alias("nadac_per_unit"),
            "pricing_unit",
            F.col("effective_date").alias("start_date"),
            "last_seen",
        )
    )
    by_start = per_code.orderBy("start_date", "last_seen", "nadac_per_unit", "pricing_unit")
    by_seen_up = per_code.orderBy(
        F.col("last_seen").asc(), F.col("start_date").asc(), F.col("nadac_per_unit").asc(), F.col("pricing_unit").asc()
    )
    by_seen_down = per_code.orderBy(
        F.col("last_seen").desc(),
        F.col("start_date").desc(),
        F.col("nadac_per_unit").desc(),
        F.col("pricing_unit").desc(),
    )
    previous = F.lag("nadac_per_unit").over(by_start)
    next_start = F.lead("start_date").over(by_start)
    change = (F.col("nadac_per_unit") - F.col("previous_price")).cast(CHANGE)
    return (
        kept.withColumn("previous_price", previous)
        .withColumn("next_start", next_start)
        .withColumn("is_first_price", F.row_number().over(by_seen_up) == 1)
        .withColumn("is_last_price", F.row_number().over(by_seen_down) == 1)
        .select(
            "ndc",
            "nadac_description",
            "nadac_per_unit",
            "pricing_unit",
            "start_date",
            F.coalesce(F.date_sub("next_start", 1), F.date_add("last_seen", 6)).alias("end_date"),
            "is_first_price",
            "is_last_price",
            change.alias("dollar_change"),
            F.round(F.try_divide(change, F.col("previous_price")), 6).cast(PERCENT).alias("percent_change"),
            F.signum(change).cast("int").alias("change_type"),
        )
    )


def brand_vs_generic(tty: Column) -> Column:
    return (
        F.when(tty.isin("SCD", "GPCK"), F.lit("generic"))
        .when(tty.isin("SBD", "BPCK"), F.lit("brand"))
        .otherwise(F.lit("unknown"))
    )


def enrich_prices(history: DataFrame, prices: DataFrame, ndcs_to_products: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Price intervals with their product, brand-or-generic, current-release and recency flags."""
    newest_release = prices.agg(F.max("as_of_date").alias("as_of_date"))
    current = (
        prices.join(F.broadcast(newest_release), "as_of_date")
        .select("ndc", "nadac_per_unit", F.col("effective_date").alias("start_date"))
        .distinct()
        .withColumn("is_from_current_release", F.lit(True))
    )
    products = one_product_per_code(ndcs_to_products).select(
        "ndc", "product_rxcui", "product_name", "product_tty", "clinical_product_rxcui", "clinical_product_name"
    )
    today_col = F.lit(today).cast("date") if not isinstance(today, Column) else today
    out = (
        history.join(products, "ndc", "left")
        .join(current, ["ndc", "nadac_per_unit", "start_date"], "left")
        .withColumn("brand_vs_generic", brand_vs_generic(F.col("product_tty")))
        .withColumn("is_from_current_release", F.coalesce("is_from_current_release", F.lit(False)))
    )
    for days in (30, 60, 90, 180, 365):
        out = out.withColumn(f"is_within_{days}_days", F.col("end_date") >= F.date_sub(today_col, days))
    return out.select(
        "ndc",
        "nadac_description",
        "nadac_per_unit",
        "pricing_unit",
        "start_date",
        "end_date",
        "is_first_price",
        "is_last_price",
        "dollar_change",
        "percent_change",
        "change_type",
        "product_rxcui",
        "product_name",
        "product_tty",
        "clinical_product_rxcui",
        "clinical_product_name",
        "brand_vs_generic",
        "is_from_current_release",
        *[f"is_within_{d}_days" for d in (30, 60, 90, 180, 365)],
    )


def current_prices(enriched: DataFrame) -> DataFrame:
    """The current interval (is_last_price) of each package code."""
    return enriched.where("is_last_price").select(
        "ndc",
        "nadac_description",
        "nadac_per_unit",
        "pricing_unit",
        "start_date",
        "end_date",
        "product_rxcui",
        "product_name",
        "brand_vs_generic",
        "is_from_current_release",
        "is_within_30_days",
    )


def generic_savings(enriched: DataFrame) -> DataFrame:
    """For each brand package priced now, the cheapest generic of its clinical product and what switching saves per unit.

    Only prices in the same unit compare.  A brand without generics keeps its row.
    """
    now = enriched.where("is_last_price AND is_from_current_release AND clinical_product_rxcui IS NOT NULL")
    brands = now.where("brand_vs_generic = 'brand'").select(
        "ndc", "product_rxcui", "product_name", "clinical_product_rxcui", "pricing_unit", F.col("nadac_per_unit").alias("brand_price")
    ).distinct()
    price_and_code = F.struct(F.col("nadac_per_unit").alias("price"), "ndc")
    generics = now.where("brand_vs_generic = 'generic'").groupBy("clinical_product_rxcui", "pricing_unit").agg(
        F.count_distinct("ndc").alias("n"), F.min(F.when(F.col("nadac_per_unit").isNotNull(), price_and_code)).alias("cheapest")
    )
    saving = F.col("brand_price") - F.col("cheapest.price")
    return brands.join(generics, ["clinical_product_rxcui", "pricing_unit"], "left").select(
        "ndc", "product_rxcui", "product_name", "clinical_product_rxcui", "pricing_unit", "brand_price",
        F.coalesce("n", F.lit(0)).alias("generic_count"),
        F.col("cheapest.ndc").alias("generic_ndc"), F.col("cheapest.price").alias("generic_price"),
        saving.cast("decimal(13,5)").alias("saving"),
        F.round(saving / F.nullif("brand_price", F.lit(0).cast("decimal(12,5)")), 6).cast("decimal(18,6)").alias("saving_fraction"),
    )


def shortage_alternatives(shortage_items: DataFrame, ndcs_to_products: DataFrame, current: DataFrame) -> DataFrame:
    """For each package code in shortage, other packages of its clinical product that no shortage affects, with their price.

    An affected code without clinical product, and a product without alternatives,
    keep one row whose other columns are null.
    """
    items = shortage_items.where(F.col("ndc_11").isNotNull()).select("detail_url", "ndc_11", "ndc_type").distinct()
    affected = items.where("ndc_type = 'affected'").drop("ndc_type")
    available = items.where("ndc_type = 'available'").select("detail_url", F.col("ndc_11").alias("alternative_ndc"), F.lit(True).alias("listed"))
    packages = ndcs_to_products.where(F.col("clinical_product_rxcui").isNotNull())
    products = packages.select(F.col("ndc").alias("ndc_11"), "clinical_product_rxcui").distinct()
    alternatives = packages.where("active").select("clinical_product_rxcui", F.col("ndc").alias("alternative_ndc")).distinct().join(
        affected.select(F.col("ndc_11").alias("alternative_ndc")).distinct(), "alternative_ndc", "left_anti"
    )
    prices = current.select(F.col("ndc").alias("alternative_ndc"), "nadac_per_unit", "pricing_unit", "is_from_current_release")
    return (
        affected.join(products, "ndc_11", "left")
        .join(alternatives, "clinical_product_rxcui", "left")
        .join(available, ["detail_url", "alternative_ndc"], "left")
        .join(prices, "alternative_ndc", "left")
        .select(
            "detail_url", "ndc_11", "clinical_product_rxcui", "alternative_ndc",
            F.when(F.col("alternative_ndc").isNotNull(), F.coalesce("listed", F.lit(False))).alias("listed_available"),
            "nadac_per_unit", "pricing_unit", "is_from_current_release",
        )
    )


def current_pack_cost(pack_sizes: DataFrame, history: DataFrame) -> DataFrame:
    """What one package costs now: the current unit price times the units per package."""
    last = history.where("is_last_price").select(
        F.col("ndc").alias("ndc11"),
        "nadac_per_unit",
        "pricing_unit",
        "start_date",
        "dollar_change",
        "percent_change",
        "change_type",
    )
    joined = pack_sizes.where(F.col("ndc11").isNotNull()).join(last, "ndc11")
    return joined.select(
        "ndc11",
        "packagedescription",
        "total_product",
        "innermost_unit",
        "outermost_unit",
        "nadac_per_unit",
        "pricing_unit",
        "start_date",
        (F.col("nadac_per_unit") * F.col("total_product")).cast(PACK_COST).alias("pack_cost"),
        "dollar_change",
        "percent_change",
        "change_type",
    )


def one_product_per_code(ndcs_to_products: DataFrame) -> DataFrame:
    """Keep one product per package code (lowest product id by number, active first)."""
    ranked = F.min(
        F.struct(
            F.col("product_rxcui").try_cast("decimal(38,0)").alias("n"),
            F.col("product_rxcui").alias("v"),
            (~F.col("active")).alias("inactive"),
            (~F.col("prescribable")).alias("not_prescribable"),
            F.struct(
                "product_rxcui",
                "product_name",
                "product_tty",
                "clinical_product_rxcui",
                "clinical_product_name",
                "clinical_product_tty",
                "active",
                "prescribable",
            ).alias("row"),
        )
    )
    return ndcs_to_products.groupBy("ndc").agg(ranked.alias("best")).select("ndc", "best.row.*")


def retail_numeric(text: Column) -> Column:
    """Numeric value of a retail price text such as '$8,580.23'."""
    return F.regexp_replace(text, "[$,]", "").try_cast("decimal(16,6)")


RETAIL_PACK = "decimal(38,10)"


def _with_pack_columns(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("nadac_per_pack", (F.col("nadac_per_unit") * F.col("total_product")).cast(PACK_COST))
        .withColumn(
            "mccpd_per_pack", (retail_numeric(F.col("mccpd_per_unit")) * F.col("total_product")).cast(RETAIL_PACK)
        )
        .withColumn(
            "mccpd_per_billing_pack",
            (retail_numeric(F.col("mccpd_per_billing_unit")) * F.col("total_product")).cast(RETAIL_PACK),
        )
    )


def _retail(retail: DataFrame) -> DataFrame:
    return retail.select(
        "ndc",
        F.col("unit_price").alias("mccpd_per_unit"),
        F.col("unit_billing_price").alias("mccpd_per_billing_unit"),
        F.col("medication_name").alias("mccpd_description"),
    )


def _sizes(pack_sizes: DataFrame) -> DataFrame:
    return pack_sizes.where(F.col("ndc11").isNotNull()).select(
        F.col("ndc11").alias("ndc"),
        "total_product",
        "innermost_unit",
        "outermost_unit",
        "packagedescription",
    )


def pack_pricing(current: DataFrame, retail: DataFrame, pack_sizes: DataFrame) -> DataFrame:
    """Current unit and pack prices per package from the survey and the retail list."""
    survey = current.select("ndc", "product_name", "nadac_per_unit", "nadac_description")
    shop = _retail(retail)
    codes = survey.select("ndc").unionByName(shop.select("ndc")).distinct()
    joined = codes.join(survey, "ndc", "left").join(shop, "ndc", "left").join(_sizes(pack_sizes), "ndc", "left")
    return _with_pack_columns(joined).select(
        "ndc",
        "product_name",
        "nadac_per_unit",
        "nadac_per_pack",
        "mccpd_per_unit",
        "mccpd_per_billing_unit",
        "mccpd_per_pack",
        "mccpd_per_billing_pack",
        F.col("total_product").alias("pack_size"),
        F.col("innermost_unit").alias("unit_of_measure"),
        F.col("outermost_unit").alias("saleable_unit"),
        F.col("packagedescription").alias("fda_package_description"),
        "nadac_description",
        "mccpd_description",
    )


def pack_pricing_history(history: DataFrame, retail: DataFrame, pack_sizes: DataFrame) -> DataFrame:
    """Every survey interval with its pack price, plus retail prices, per package description."""
    survey = history.select("ndc", "nadac_per_unit", "start_date", "end_date", "nadac_description")
    shop = _retail(retail)
    retail_only = shop.select("ndc").distinct().join(survey.select("ndc").distinct(), "ndc", "left_anti")
    rows = survey.unionByName(retail_only, allowMissingColumns=True)
    joined = rows.join(shop, "ndc", "left").join(_sizes(pack_sizes), "ndc", "left")
    return _with_pack_columns(joined).select(
        "ndc",
        "nadac_per_unit",
        "nadac_per_pack",
        "start_date",
        "end_date",
        "mccpd_per_unit",
        "mccpd_per_billing_unit",
        "mccpd_per_pack",
        "mccpd_per_billing_pack",
        F.col("total_product").alias("pack_size"),
        F.col("innermost_unit").alias("unit_of_measure"),
        F.col("outermost_unit").alias("saleable_unit"),
        F.col("packagedescription").alias("fda_package_description"),
        "nadac_description",
        "mccpd_description",
    )


# Load rules of survey lines, checked in this order; the first failing one is reported.
VALIDATION_RULE_NAMES = ["bad_ndc", "no_description", "no_effective_date", "bad_price", "bad_as_of_date"]


def _validation_rules() -> list[tuple[str, Column]]:
    return [
        ("bad_ndc", ~F.coalesce(F.col("ndc").rlike(r"^[0-9]{11}\z"), F.lit(False))),
        ("no_description", F.col("ndc_description").isNull()),
        ("no_effective_date", F.col("effective_date").isNull()),
        ("bad_price", F.col("nadac_per_unit").isNull() | (F.col("nadac_per_unit") < 0)),
        ("bad_as_of_date", F.col("as_of_date").isNull() | (F.col("as_of_date") < F.col("effective_date"))),
    ]


def _reason() -> Column:
    reason = F.lit(None).cast("string")
    for name, failed in reversed(_validation_rules()):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def validate_price_snapshots(prices: DataFrame) -> DataFrame:
    """Incoming survey lines that break a load rule, with the first failing rule."""
    return (
        prices.withColumn("reason", _reason())
        .where(F.col("reason").isNotNull())
        .select("ndc", "as_of_date", "effective_date", F.col("nadac_per_unit").cast(PRICE), "reason")
    )


def valid_prices(prices: DataFrame) -> DataFrame:
    """Incoming survey lines that pass every load rule."""
    return prices.where(_reason().isNull())


def approx_distinct_ndcs_by_labeler(prices: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct package codes per labeler (HyperLogLog++, mergeable across tasks)."""
    return prices.groupBy(F.substring("ndc", 1, 5).alias("labeler")).agg(
        F.approx_count_distinct("ndc", rsd=relative_error).cast("double").alias("approx_ndcs")
    )


def approx_price_quantiles(current: DataFrame, prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of current unit prices by unit and rate-setting class."""
    latest = prices.where(F.col("ndc").isNotNull()).groupBy("ndc").agg(
        F.max(
            F.struct("as_of_date", "effective_date", "nadac_per_unit", "classification_for_rate_setting")
        )["classification_for_rate_setting"].alias("classification_for_rate_setting")
    )
    joined = current.select("ndc", "pricing_unit", "nadac_per_unit").join(latest, "ndc", "left")
    return joined.groupBy("pricing_unit", "classification_for_rate_setting").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("nadac_per_unit", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("nadac_per_unit", 0.9, accuracy).cast("double").alias("p90"),
    )


def price_change_summary(history: DataFrame) -> DataFrame:
    """How each package code's unit price moved over its whole history.

    One aggregation per code over its price intervals: number of intervals,
    increases and decreases, the first and current prices with their start
    dates, and the overall change (percent as a fraction, null from a price of 0).
    """
    first = F.max(F.when(F.col("is_first_price"), F.struct("start_date", "nadac_per_unit")))
    last = F.max(F.when(F.col("is_last_price"), F.struct("start_date", "nadac_per_unit")))
    per_code = history.groupBy("ndc").agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.count(F.when(F.col("change_type") == 1, F.lit(1))).alias("n_increases"),
        F.count(F.when(F.col("change_type") == -1, F.lit(1))).alias("n_decreases"),
        first.alias("first"),
        last.alias("last"),
    )
    change = (F.col("last.nadac_per_unit") - F.col("first.nadac_per_unit")).cast(CHANGE)
    return per_code.select(
        "ndc",
        "n_intervals",
        "n_increases",
        "n_decreases",
        F.col("first.nadac_per_unit").alias("first_price"),
        F.col("first.start_date").alias("first_start_date"),
        F.col("last.nadac_per_unit").alias("current_price"),
        F.col("last.start_date").alias("current_start_date"),
        change.alias("total_change"),
        F.round(F.try_divide(change, F.col("first.nadac_per_unit")), 6).cast(PERCENT).alias("total_percent_change"),
    )


def price_trends_by_product(history: DataFrame, ndcs_to_products: DataFrame) -> DataFrame:
    """Monthly unit prices of each clinical product across its package codes.

    For every month whose first day falls inside a price interval, the codes of
    a clinical product priced that day (per pricing unit) give a count, the
    lowest, highest and mean unit price.  Intervals are expanded to month starts
    in the row (a bounded array), then grouped with partial aggregation.
    """
    products = one_product_per_code(ndcs_to_products).where(F.col("clinical_product_rxcui").isNotNull()).select(
        "ndc", "clinical_product_rxcui", "clinical_product_name"
    )
    first_month = F.when(F.dayofmonth("start_date") == 1, F.trunc("start_date", "month")).otherwise(
        F.add_months(F.trunc("start_date", "month"), 1)
    )
    months = history.select(
        "ndc",
        "pricing_unit",
        "nadac_per_unit",
        F.explode(
            F.when(
                first_month <= F.col("end_date"),
                F.sequence(first_month, F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("month"),
    )
    joined = months.join(products, "ndc")
    return joined.groupBy("clinical_product_rxcui", "clinical_product_name", "pricing_unit", "month").agg(
        F.countDistinct("ndc").alias("n_codes"),
        F.min("nadac_per_unit").alias("min_price"),
        F.max("nadac_per_unit").alias("max_price"),
        F.round(F.avg("nadac_per_unit"), 6).cast("decimal(18,6)").alias("mean_price"),
    )
