"""Jobs over drug-plan files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medlake.operators import coverage
from medlake.sources.tables import read_table


def beneficiary_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Cost sharing of every drug plan, with codes decoded and repeated lines left out."""
    return coverage.beneficiary_costs(read_table(spark, folder, "part_d_costs").distinct())
