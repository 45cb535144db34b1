"""Hospital cost reports: one profile per report from the text and numeric cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ownership (control type) codes of hospital cost reports and their names.
OWNERSHIP_TYPES = {
    "1": "voluntary nonprofit-church",
    "2": "voluntary nonprofit-other",
    "3": "proprietary-individual",
    "4": "proprietary-corporation",
    "5": "proprietary-partnership",
    "6": "proprietary-other",
    "7": "governmental-federal",
    "8": "governmental-city-county",
    "9": "governmental-county",
    "10": "governmental-state",
    "11": "governmental-hospital district",
    "12": "governmental-city",
    "13": "governmental-other",
}

# Report cells read into the profile: name -> (worksheet, line, column).
TEXT_CELLS = {
    "hospital_name": ("S200001", "00300", "00100"),
    "street_address": ("S200001", "00100", "00100"),
    "city": ("S200001", "00200", "00100"),
    "state": ("S200001", "00200", "00200"),
    "zip": ("S200001", "00200", "00300"),
}
NUMBER_CELLS = {
    "hosp_bed_count": ("S300001", "01400", "00200"),
    "ld_bed_count": ("S300001", "03200", "00200"),
    "resident_count": ("S300001", "01400", "00900"),
    "total_revenue": ("G300000", "00200", "00100"),
    "net_revenue": ("G300000", "00300", "00100"),
}


def _cells(cells: DataFrame, wanted: dict, value: str) -> DataFrame:
    """Pivot the wanted cells into columns; a repeated cell keeps its greatest value.

    The filter on the cell coordinates reaches the Parquet scan, and the pivot
    is one conditional aggregation per report with partial aggregation.
    """
    cond = F.lit(False)
    for sheet, line, column in wanted.values():
        cond = cond | ((F.col("wksht_cd") == sheet) & (F.col("line_num") == line) & (F.col("clmn_num") == column))
    picked = cells.where(cond)
    return picked.groupBy("rpt_rec_num").agg(
        *[
            F.max(
                F.when(
                    (F.col("wksht_cd") == sheet) & (F.col("line_num") == line) & (F.col("clmn_num") == column),
                    F.col(value),
                )
            ).alias(name)
            for name, (sheet, line, column) in wanted.items()
        ]
    )


def hospital_profiles(reports: DataFrame, alpha: DataFrame, numbers: DataFrame) -> DataFrame:
    """One profile per cost report: identity, ownership, address, beds, residents and revenue."""
    ownership = F.lit("unknown")
    for code, name in reversed(list(OWNERSHIP_TYPES.items())):
        ownership = F.when(F.col("prvdr_ctrl_type_cd") == code, F.lit(name)).otherwise(ownership)
    text = _cells(alpha, TEXT_CELLS, "itm_alphnmrc_itm_txt")
    nums = _cells(numbers, NUMBER_CELLS, "itm_val_num")
    out = reports.join(text, "rpt_rec_num", "left").join(nums, "rpt_rec_num", "left")
    total_beds = (F.coalesce("hosp_bed_count", F.lit(0)) + F.coalesce("ld_bed_count", F.lit(0))).cast("decimal(25,6)")
    return out.select(
        F.col("prvdr_num").alias("cms_id"),
        F.col("npi").cast("bigint").alias("npi"),
        F.col("prvdr_ctrl_type_cd").alias("ownership_code"),
        ownership.alias("ownership_type"),
        *TEXT_CELLS.keys(),
        F.col("hosp_bed_count").cast("decimal(24,6)").alias("hosp_bed_count"),
        F.col("ld_bed_count").cast("decimal(24,6)").alias("ld_bed_count"),
        total_beds.alias("total_bed_count"),
        F.col("resident_count").cast("decimal(24,6)").alias("resident_count"),
        F.col("total_revenue").cast("decimal(24,6)").alias("total_revenue"),
        F.col("net_revenue").cast("decimal(24,6)").alias("net_revenue"),
        F.col("rpt_rec_num").cast("bigint").alias("rpt_rec_num"),
    )
