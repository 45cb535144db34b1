"""Plan formulary files: decode beneficiary cost sharing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coverage levels of the beneficiary cost file.
COVERAGE_LEVELS = {0: "pre-deductible", 1: "initial coverage", 3: "catastrophic"}
# Days-supply codes and the supply each stands for.
DAYS_SUPPLY = {1: "30", 2: "90", 4: "60", 3: "other"}
# Cost-sharing types.
COST_TYPES = {0: "not offered", 1: "copay", 2: "coinsurance"}
# Pharmacy channels, as column suffixes.
CHANNELS = ["pref", "nonpref", "mail_pref", "mail_nonpref"]


def _decode(col: str, mapping: dict) -> Column:
    code = F.col(col).try_cast("int")
    out = F.lit(None).cast("string")
    for key, name in reversed(list(mapping.items())):
        out = F.when(code == key, F.lit(name)).otherwise(out)
    return out


def beneficiary_costs(costs: DataFrame) -> DataFrame:
    """Decoded coverage level, days supply and cost type per pharmacy channel; unknown codes give null."""
    cols = [
        "contract_id",
        "plan_id",
        "segment_id",
        F.col("coverage_level").alias("coverage_level_id"),
        _decode("coverage_level", COVERAGE_LEVELS).alias("coverage_level"),
        "tier",
        F.col("days_supply").alias("days_supply_id"),
        _decode("days_supply", DAYS_SUPPLY).alias("days_supply"),
    ]
    for ch in CHANNELS:
        cols += [
            F.col(f"cost_type_{ch}").alias(f"cost_type_{ch}_id"),
            _decode(f"cost_type_{ch}", COST_TYPES).alias(f"cost_type_{ch}"),
            F.col(f"cost_amt_{ch}").try_cast("decimal(14,2)").alias(f"cost_amt_{ch}"),
            F.col(f"cost_min_amt_{ch}").try_cast("decimal(14,2)").alias(f"cost_min_amt_{ch}"),
            F.col(f"cost_max_amt_{ch}").try_cast("decimal(14,2)").alias(f"cost_max_amt_{ch}"),
        ]
    cols += ["tier_specialty_yn", "ded_applies_yn"]
    return costs.select(*cols)
