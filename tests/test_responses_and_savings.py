"""Unusable responses, cheaper generics and shortage alternatives, on rows made up here."""

import datetime as dt
from decimal import Decimal

from medlake.operators import pricing
from medlake.plans.loads import publish_checked_responses
from medlake.versioned import VersionedTable

BODIES = [  # source, body, reason
    ("retail", '{"results": []}', None),
    ("retail", ' \n{"a": {"b": [1e5, -0.5, "\\u00e9", null]}, "a": 2}\t', None),
    ("retail", '{"long": ' + "9" * 5000 + "}", None),
    ("retail", '{"results": [', "malformed"),
    ("retail", '{"a": 1} {"b": 2}', "malformed"),
    ("retail", '{"a": 1}]', "malformed"),
    ("retail", "{'a': 1}", "malformed"),
    ("retail", '{"a": NaN}', "malformed"),
    ("retail", '{"a": 01}', "malformed"),
    ("retail", '{"a": "line\nbreak"}', "malformed"),
    ("retail", '[{"a": 1}]', "malformed"),
    ("retail", ' {"a": 1}', "malformed"),
    ("vsac_tags", '<?xml version="1.0" encoding="UTF-16"?><a b="1">é</a>\n', None),
    ("vsac_tags", "<a><b></a>", "malformed"),
    ("vsac_tags", "<a/><b/>", "malformed"),
    ("atc_page", "<p>no end", None),
    ("enforcement", None, "empty"),
    ("atc_page", " \t\r\n", "empty"),
]


def test_each_response_is_usable_or_rejected(spark, tmp_path):
    day = dt.datetime(2025, 1, 1)
    rows = [(source, f"u{i}", day, 200, body) for i, (source, body, _) in enumerate(BODIES)]
    rows += [("retail", "u0", day + dt.timedelta(1), 500, "{}"), ("retail", "again", day, None, "{}"), ("rxclass", "u0", day, 404, None)]
    given = spark.createDataFrame(rows, "source string, url string, fetched_at timestamp, http_status int, body string")
    usable, rejected = str(tmp_path / "usable"), str(tmp_path / "rejected")
    found = {(r.source, r.url, r.http_status): (r.reason, r.fetch_again) for r in publish_checked_responses(spark, given, usable, rejected).collect()}
    expected = {(source, f"u{i}", 200): (reason, True) for i, (source, _, reason) in enumerate(BODIES) if reason}
    # an earlier response to the first call is usable; another source's call is another call
    expected |= {("retail", "u0", 500): ("failed", False), ("retail", "again", None): ("failed", True), ("rxclass", "u0", 404): ("failed", True)}
    assert found == expected
    passed, rejects = VersionedTable(spark, usable).read(), VersionedTable(spark, rejected).read()
    assert passed.columns == given.columns and passed.count() + rejects.count() == len(rows)
    assert {r.body for r in rejects.where("reason = 'malformed'").collect()} == {b for _, b, reason in BODIES if reason == "malformed"}


def test_generic_savings(spark):
    columns = (
        "ndc string, product_rxcui string, clinical_product_rxcui string, brand_vs_generic string, pricing_unit string, price string, "
        "is_last_price boolean, is_from_current_release boolean"
    )
    rows = [
        ("b1", "B", "C", "brand", "EA", "3.00000", True, True),
        ("b2", "B", "C", "brand", "ML", "3.00000", True, True),  # no generic in this unit
        ("b3", "B", "C", "brand", None, "0.00000", True, True),
        ("b4", "B", "C", "brand", "EA", "9.00000", True, False),  # no longer priced
        ("b5", "B", None, "brand", "EA", "9.00000", True, True),
        ("b6", "D", "E", "brand", "EA", "0.00000", True, True),
        ("g2", "C", "C", "generic", "EA", "1.00000", True, True),
        ("g1", "C", "C", "generic", "EA", "1.00000", True, True),
        ("g0", "C", "C", "generic", "EA", None, True, True),
        ("g3", "C", "C", "generic", "EA", "0.10000", False, True),
        ("g4", "E", "E", "generic", "EA", "2.50000", True, True),
    ]
    enriched = spark.createDataFrame([*rows, rows[0]], columns).selectExpr("*", "cast(price as decimal(12,5)) nadac_per_unit", "'name' product_name")
    found = {r.ndc: (r.generic_count, r.generic_ndc, r.generic_price, r.saving, r.saving_fraction) for r in pricing.generic_savings(enriched).collect()}
    none = (0, None, None, None, None)
    assert found == {
        "b1": (3, "g1", Decimal(1), Decimal(2), Decimal("0.666667")), "b2": none, "b3": none,
        "b6": (1, "g4", Decimal("2.5"), Decimal("-2.5"), None),
    }


def test_shortage_alternatives(spark):
    items = spark.createDataFrame(
        [("p", "1", "affected"), ("p", "1", "affected"), ("p", "2", "available"), ("q", "4", "affected"), ("q", "5", "affected"), ("q", None, "affected"),
         ("q", "9", "affected"), ("q", "2", "available")],
        "detail_url string, ndc_11 string, ndc_type string",
    )
    products = spark.createDataFrame(
        [("1", "A", True), ("2", "A", True), ("3", "A", True), ("3", "A", False), ("6", "A", False), ("4", "A", True), ("5", "B", True), ("9", None, True)],
        "ndc string, clinical_product_rxcui string, active boolean",
    )
    current = spark.createDataFrame([("2", 1.5, "EA", True)], "ndc string, nadac_per_unit double, pricing_unit string, is_from_current_release boolean")
    found = {tuple(r) for r in pricing.shortage_alternatives(items, products, current).collect()}
    assert found == {
        ("p", "1", "A", "2", True, 1.5, "EA", True), ("p", "1", "A", "3", False, None, None, None),
        ("q", "4", "A", "2", True, 1.5, "EA", True), ("q", "4", "A", "3", False, None, None, None),
        ("q", "5", "B", None, None, None, None, None), ("q", "9", None, None, None, None, None, None),
    }
