"""Independent SQL statement (DuckDB dialect) of the value-set expansion."""

from medlake.plans.enrichment_sql import _expand_value_sets

EXPAND_VALUE_SETS_SQL = _expand_value_sets()
