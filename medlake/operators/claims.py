"""Pharmacy claims: what the drugs cost on the day they were filled, and who takes drugs that interact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_claims(claims: DataFrame, history: DataFrame) -> DataFrame:
    """Add to each claim the acquisition cost in force on its ``fill_date``.

    ``claims`` has ``ndc``, ``fill_date`` and ``quantity`` besides its own columns,
    ``history`` the price intervals of each code, which do not overlap.  Claims
    without a price on their day keep their row with null prices.

    Intervals are cut at the ends of months, so a claim meets only those of its own
    month, and the claims of a common code spread over as many keys as it has months.
    """
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
    prices = history.where("start_date <= end_date").select(
        F.col("ndc").alias("priced_ndc"), "start_date", "end_date", "nadac_per_unit", "pricing_unit", F.explode(months).alias("month")
    )
    in_force = (
        (F.col("ndc") == F.col("priced_ndc")) & (F.trunc("fill_date", "month") == F.col("month"))
        & F.col("fill_date").between(F.col("start_date"), F.col("end_date"))
    )
    return claims.join(prices, in_force, "left").select(
        *[claims[c] for c in claims.columns], "start_date", "nadac_per_unit", "pricing_unit",
        (F.col("nadac_per_unit").cast("double") * F.col("quantity")).alias("acquisition_cost"),
    )


def periods_of_use(claims: DataFrame, ingredients: DataFrame, days: int) -> DataFrame:
    """When each patient takes each ingredient: ``patient``, ``ingredient_rxcui``, ``first_day``, ``last_day``.

    A claim covers ``days`` days from its ``fill_date``.  Periods that touch or
    overlap are one, so those of a patient and ingredient have no day in common.
    """
    fills = claims.where("patient IS NOT NULL AND fill_date IS NOT NULL").select("patient", "ndc", "fill_date").distinct()
    taken = fills.join(ingredients, "ndc").select("patient", "ingredient_rxcui", "fill_date").distinct()
    in_order = Window.partitionBy("patient", "ingredient_rxcui").orderBy("fill_date")
    starts = F.coalesce(F.datediff("fill_date", F.lag("fill_date").over(in_order)) > days, F.lit(True))
    numbered = taken.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(in_order))
    return numbered.groupBy("patient", "ingredient_rxcui", "period").agg(
        F.min("fill_date").alias("first_day"), F.date_add(F.max("fill_date"), days - 1).alias("last_day")
    ).drop("period")


def interaction_alerts(claims: DataFrame, ingredients: DataFrame, interactions: DataFrame, days: int = 30) -> DataFrame:
    """Patients who take two interacting ingredients on the same day.

    ``claims`` has ``patient``, ``ndc`` and ``fill_date``; ``ingredients`` the distinct
    ``ingredient_rxcui`` of each ``ndc``; ``interactions`` the directed pairs
    ``ingredient_rxcui``, ``interacting_rxcui``.  Returns for each patient and pair
    the first and last such day and how many there are.

    Periods are cut into parts of ``days`` days, so a patient's ingredients meet only
    those taken at about the same time, however many drugs interact with each.
    """
    periods = periods_of_use(claims, ingredients, days)
    pairs = interactions.select("ingredient_rxcui", "interacting_rxcui").distinct()
    first, last = F.unix_date("first_day"), F.unix_date("last_day")
    parts = periods.withColumn("part", F.explode(F.sequence(F.floor(first / days), F.floor(last / days)))).select(
        "patient", "part", "ingredient_rxcui",
        F.greatest(first, F.col("part") * days).alias("first"), F.least(last, F.col("part") * days + days - 1).alias("last"),
    )
    taken = parts.groupBy("patient", "part").agg(F.collect_list(F.struct("ingredient_rxcui", "first", "last")).alias("taken"))
    both = taken.select("patient", "taken", F.explode("taken").alias("one")).select("patient", "one", F.explode("taken").alias("other")).select(
        "patient", F.col("one.ingredient_rxcui").alias("ingredient_rxcui"), F.col("other.ingredient_rxcui").alias("interacting_rxcui"),
        F.greatest("one.first", "other.first").alias("first"), F.least("one.last", "other.last").alias("last"),
    ).where("first <= last")
    return both.join(pairs, ["ingredient_rxcui", "interacting_rxcui"]).groupBy("patient", "ingredient_rxcui", "interacting_rxcui").agg(
        F.date_from_unix_date(F.min("first").cast("int")).alias("first_day"), F.date_from_unix_date(F.max("last").cast("int")).alias("last_day"),
        F.sum(F.col("last") - F.col("first") + 1).alias("day_count"),
    )
