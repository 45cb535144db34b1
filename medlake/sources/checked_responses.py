"""Which saved responses can be used, and why the others cannot."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

# executors need not have this package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_SOURCES = (
    "enforcement", "retail", "rxclass", "ndc_history", "umls_mesh", "umls_snomed", "umls_descendants", "vsac_valueset",
)
XML_SOURCES = ("vsac_tags", "vsac_measure")
BLANK = r"^[ \t\r\n]*\z"


def checked_responses(responses: DataFrame) -> DataFrame:
    """Every response with the ``reason`` why it is of no use, null if it is usable.

    ``failed``: the status is not 200.  ``empty``: no body, or only white space.
    ``malformed``: the body of a JSON source is not one complete object, or that of an
    XML source is not well formed.  Pages and other sources are never malformed.
    """
    parsed = responses.mapInArrow(_with_completeness, StructType([*responses.schema, StructField("is_complete", BooleanType())]))
    return parsed.withColumn(
        "reason",
        F.when(~F.col("http_status").eqNullSafe(200), "failed")
        .when(F.col("body").isNull() | F.col("body").rlike(BLANK), "empty")
        .when(~F.col("is_complete"), "malformed"),
    ).drop("is_complete")


def rejected_responses(checked: DataFrame) -> DataFrame:
    """Unusable responses; ``fetch_again`` is false where another response to the same call is usable."""
    same_call = Window.partitionBy("source", "url")
    # bodies do not go through the window's shuffle
    calls = checked.select("source", "url", "fetched_at", "http_status", "reason")
    return (
        calls.withColumn("fetch_again", ~F.max(F.col("reason").isNull()).over(same_call))
        .where(F.col("reason").isNotNull())
        .select("source", "url", "fetched_at", "http_status", "reason", "fetch_again")
    )


def _with_completeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        complete = [_is_complete(source, body) for source, body in zip(batch["source"].to_pylist(), batch["body"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(complete, pa.bool_())], names=[*batch.schema.names, "is_complete"])


def _is_complete(source: str, body: str | None) -> bool:
    if source in JSON_SOURCES:
        try:
            # numbers are not converted: their length has no limit in JSON
            return isinstance(json.loads(body or "", parse_constant=_no_number, parse_int=len, parse_float=len), dict)
        except ValueError:
            return False
    if source in XML_SOURCES:
        try:
            expat.ParserCreate("utf-8").Parse((body or "").encode(), True)
        except (expat.ExpatError, UnicodeEncodeError):
            return False
    return True


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
