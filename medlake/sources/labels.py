"""Label documents as DataFrames: parse every document once, in parallel.

Documents are de-duplicated on their file name first (a repeated row is a copy),
which also hash-partitions them across tasks; each task then parses its
documents with the standard-library XML parser through ``mapInArrow``.  All
later label tables are column selections and explodes of the parsed record.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from medlake.sources import label_xml

# Ship the worker-side parser by value: executors need no installed package.
cloudpickle.register_pickle_by_value(label_xml)

PARSED_SCHEMA = from_arrow_schema(label_xml.PARSED)

EXTRACT_COLUMNS = [
    "zip_file",
    "document_id",
    "set_id",
    "version_number",
    "effective_date",
    "market_status",
    "application_number",
    "interaction_text",
    "ndcs",
    "organization_texts",
    "panels",
    "organizations",
]


def parse_labels(labels: DataFrame) -> DataFrame:
    """One parsed record per distinct label file, with the archive's set id and any parse error."""
    documents = labels.select("zip_file", "xml_file", "xml_content").dropDuplicates(["xml_file"])
    return documents.mapInArrow(label_xml.parse_batches, PARSED_SCHEMA)


def rejected_labels(labels: DataFrame) -> DataFrame:
    """Label documents that cannot be parsed, with the reason; ``extract_labels`` has all others."""
    return parse_labels(labels).where(F.col("parse_error").isNotNull()).select("zip_file", "xml_file", "parse_error")


def extract_labels(labels: DataFrame) -> DataFrame:
    """One nested row per label document: header, panels, codes, interactions, organizations."""
    return parse_labels(labels).where(F.col("parse_error").isNull()).select(*EXTRACT_COLUMNS)
