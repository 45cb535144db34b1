"""Loading jobs on files the tests write: directories, survey validation, recall pages.

All rows are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest

from medlake.plans import loads, publish
from medlake.sources import responses


def _write(path, text, encoding="cp1252"):
    with open(path, "wb") as handle:
        handle.write(text.encode(encoding))


def _product_line(productid, name):
    values = [productid, "1234-5678", "HUMAN PRESCRIPTION DRUG", name, "", "generic", "TABLET", "ORAL", "20200101", "",
              "ANDA", "ANDA000001", "Laboratoire Sàrl", "X", "10", "mg/1", "", "", "N", "20251231"]
    return "\t".join(values)


def test_refresh_directory_from_tab_files(spark):
    folder = tempfile.mkdtemp(prefix="medlake-directory-test-")
    header_p = "\t".join(loads.DIRECTORY_PRODUCT_COLUMNS)
    header_k = "\t".join(loads.DIRECTORY_PACKAGE_COLUMNS)
    files = {}
    for directory, pid in (("listed", "1234-5678_a"), ("excluded", "1234-5678_b")):
        pf, kf = os.path.join(folder, f"{directory}_product.txt"), os.path.join(folder, f"{directory}_package.txt")
        _write(pf, header_p + "\n" + _product_line(pid, "Crème") + "\n")
        _write(kf, header_k + "\n" + "\t".join([pid, "1234-5678", "1234-5678-90", "1 TUBE in 1 CARTON", "20200101", "", "N", "N"]) + "\n")
        files[directory] = (pf, kf)
    pf, kf = os.path.join(folder, "unfinished_product.txt"), os.path.join(folder, "unfinished_package.txt")
    names = loads.UNFINISHED_PRODUCT_COLUMNS
    _write(pf, "\t".join(names) + "\n" + "\t".join(["9_c", *names[1:]]) + "\n")
    _write(kf, "\t".join(loads.UNFINISHED_PACKAGE_COLUMNS) + "\n" + "\t".join(["9_c", "1234-5678", "1234-5678-91", "1 DRUM", "", ""]) + "\n")
    files["unfinished"] = (pf, kf)
    target = os.path.join(folder, "published")
    loads.refresh_fda_directory(spark, files, target)
    table = spark.read.parquet(target)
    rows = {r["directory"]: r for r in table.collect()}
    assert set(rows) == {"listed", "excluded", "unfinished"}
    assert rows["unfinished"]["labelername"] == "labelername" and rows["unfinished"]["proprietaryname"] is None
    assert rows["listed"]["ndc11"] == "01234567890" and rows["listed"]["proprietaryname"] == "Crème"
    assert rows["excluded"]["labelername"] == "Laboratoire Sàrl"


def test_quarantine_and_snapshot_load(spark):
    cols = (
        "ndc_description string, ndc string, nadac_per_unit decimal(12,5), effective_date date, pricing_unit string, "
        "pharmacy_type_indicator string, otc string, explanation_code string, classification_for_rate_setting string, "
        "corresponding_generic_drug_nadac_per_unit string, corresponding_generic_drug_effective_date date, as_of_date date"
    )
    d = dt.date(2024, 1, 3)
    rows = [
        ("A", "00000000001", Decimal("1"), d, "EA", None, None, None, None, "0.5", None, d),
        ("A", "00000000001", Decimal("1"), d, "EA", None, None, None, None, "0.5", None, d),
        ("B", "0000000001", Decimal("1"), d, "EA", None, None, None, None, None, None, d),
        (None, "00000000002", Decimal("1"), d, "EA", None, None, None, None, None, None, d),
        ("C", "00000000003", Decimal("-1"), d, "EA", None, None, None, None, "x", None, d),
        ("D", "00000000004", Decimal("1"), d, "EA", None, None, None, None, None, None, d - dt.timedelta(days=1)),
    ]
    folder = tempfile.mkdtemp(prefix="medlake-snapshot-test-")
    publish.load_price_snapshots(spark.createDataFrame(rows, cols), os.path.join(folder, "snapshots"), os.path.join(folder, "quarantine"))
    reasons = sorted(r["reason"] for r in spark.read.parquet(os.path.join(folder, "quarantine")).collect())
    assert reasons == ["bad_as_of_date", "bad_ndc", "bad_price", "no_description"]
    good = spark.read.parquet(os.path.join(folder, "snapshots")).collect()
    assert len(good) == 1 and good[0]["corresponding_generic_drug_nadac_per_unit"] == Decimal("0.50000")


def test_recall_page_without_number_fails(spark):
    body = json.dumps({"results": [{"recall_number": "R-1"}, {"status": "Ongoing"}]})
    df = spark.createDataFrame(
        [("enforcement", "https://e/1", dt.datetime(2025, 1, 1), 200, body)],
        "source string, url string, fetched_at timestamp, http_status int, body string",
    )
    with pytest.raises(Exception):
        responses.recall_reports(df).collect()
