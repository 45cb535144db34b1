"""Saved HTML pages as DataFrames (parsed in parallel with ``mapInArrow``)."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from medlake.sources import html_pages
from medlake.sources.responses import successful

cloudpickle.register_pickle_by_value(html_pages)


def _pages(responses: DataFrame, source: str) -> DataFrame:
    # One body per URL; the aggregation also spreads pages over tasks.
    return successful(responses, source).select("url", "body")


def atc_children_from_pages(responses: DataFrame) -> DataFrame:
    """Classification codes and names listed on the saved class index pages."""
    lines = _pages(responses, "atc_page").mapInArrow(
        html_pages.index_line_batches, from_arrow_schema(html_pages.INDEX_LINE)
    )
    code = F.regexp_extract(F.trim("line"), r"^\p{L}[\p{L}\p{N}]*(?!\S)", 0)
    listed = lines.select("page_code", code.alias("atc_code"), F.trim("line").alias("line")).where(
        F.startswith("atc_code", "page_code") & (F.length("atc_code") > F.length("page_code"))
    )
    level = F.when(F.length("atc_code") == 1, 1)
    for number, length in ((2, 3), (3, 4), (4, 5), (5, 7)):
        level = level.when(F.length("atc_code") == length, number)
    rest = F.trim(F.substr("line", F.length("atc_code") + 1))
    from_first_number = r"(?s)(?:^|\s)(?=[.,]*\d)\d*[.,]?\d*[.,]?\d*(?:\s.*|$)"
    name = F.when(rest == "", "N/A").otherwise(F.trim(F.regexp_replace(rest, from_first_number, "")))
    return listed.select("atc_code", name.alias("atc_name"), level.cast("int").alias("atc_level")).where(
        "atc_level IS NOT NULL"
    ).distinct()


def ddd_from_pages(responses: DataFrame) -> DataFrame:
    """Defined daily doses from the dose tables of the saved class pages."""
    rows = _pages(responses, "atc_page").mapInArrow(html_pages.ddd_batches, from_arrow_schema(html_pages.DDD_ROW))
    return rows.distinct()


def _shortage_index(responses: DataFrame) -> DataFrame:
    links = _pages(responses, "shortage_index").mapInArrow(
        html_pages.shortage_link_batches, from_arrow_schema(html_pages.SHORTAGE_LINK)
    )
    return links.select(
        F.regexp_extract("link", "=([^=]*)$", 1).try_cast("int").alias("id"),
        "name",
        F.concat(F.substring_index("index_url", "?", 1), F.lit("/"), F.lower("link")).alias("detail_url"),
    ).distinct()


def _shortage_details(responses: DataFrame) -> DataFrame:
    return _pages(responses, "shortage_detail").mapInArrow(
        html_pages.shortage_detail_batches, from_arrow_schema(html_pages.SHORTAGE_DETAIL)
    )


def _linked_details(responses: DataFrame) -> DataFrame:
    index = _shortage_index(responses)
    details = _shortage_details(responses).withColumn("url_key", F.lower("url"))
    return index.join(details, F.lower(index.detail_url) == details.url_key, "left")


def current_shortages(responses: DataFrame) -> DataFrame:
    """Current shortages with their dates and the five text lists."""
    joined = _linked_details(responses)
    return joined.select(
        "id",
        "name",
        "detail_url",
        *html_pages.SHORTAGE_LISTS.values(),
        F.try_to_date("created_text", "MMMM d, yyyy").alias("created_date"),
        F.try_to_date("updated_text", "MMMM d, yyyy").alias("updated_date"),
    ).select(
        "id",
        "name",
        "detail_url",
        "shortage_reasons",
        "resupply_dates",
        "alternatives_and_management",
        "care_implications",
        "safety_notices",
        "created_date",
        "updated_date",
    )


def shortage_ndcs(responses: DataFrame) -> DataFrame:
    """Affected and available products of each shortage, split into their fields."""
    joined = _linked_details(responses).select("id", "detail_url", F.explode("products").alias("p"))
    items = joined.where(F.col("p.item").contains(",")).select(
        "id",
        "detail_url",
        F.regexp_replace("p.item", r"\(([^)]*),([^)]*)\)", "($1$2)").alias("item"),
        F.col("p.ndc_type").alias("ndc_type"),
    )
    fields = F.split("item", ",")
    code = F.regexp_extract("item", "[0-9]{5}-[0-9]{4}-[0-9]{2}", 0)
    return items.select(
        "id",
        "detail_url",
        F.get(fields, 0).alias("product"),
        F.get(fields, 1).alias("manufacturer"),
        F.array_join(F.slice(fields, 3, F.greatest(F.size(fields) - 3, F.lit(0))), ",").alias("description"),
        F.when(code != "", F.regexp_replace(code, "-", "")).alias("ndc_11"),
        "ndc_type",
    )
