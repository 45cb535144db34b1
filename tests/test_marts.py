"""Marts, checks and the operators without a source table, on rows the tests build.

Products, hospitals, plans and codes below are made up for the tests.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from medlake.operators import coverage, hospitals, quality, terminology


def test_hospital_profile_cells(spark):
    reports = spark.createDataFrame([(1, "4", "X1", 10), (2, None, "X2", None)], "rpt_rec_num bigint, prvdr_ctrl_type_cd string, prvdr_num string, npi bigint")
    alpha = spark.createDataFrame(
        [(1, "S200001", "00300", "00100", "General"), (1, "S200001", "00300", "00100", "General "),
         (1, "S200001", "00200", "00200", "TX")],
        "rpt_rec_num bigint, wksht_cd string, line_num string, clmn_num string, itm_alphnmrc_itm_txt string",
    )
    nmrc = spark.createDataFrame(
        [(1, "S300001", "01400", "00200", Decimal("100")), (1, "S300001", "01400", "00200", Decimal("120")),
         (2, "S300001", "03200", "00200", Decimal("5"))],
        "rpt_rec_num bigint, wksht_cd string, line_num string, clmn_num string, itm_val_num decimal(24,6)",
    )
    got = {r["rpt_rec_num"]: r for r in hospitals.hospital_profiles(reports, alpha, nmrc).collect()}
    one, two = got[1], got[2]
    assert one["ownership_type"] == "proprietary-corporation" and two["ownership_type"] == "unknown"
    assert one["hospital_name"] == "General " and one["state"] == "TX" and one["city"] is None
    assert one["hosp_bed_count"] == Decimal("120") and one["total_bed_count"] == Decimal("120")
    assert two["total_bed_count"] == Decimal("5") and two["hosp_bed_count"] is None


def test_quality_checks(spark):
    df = spark.createDataFrame([("a", 1, None), (None, None, 3), ("a", 2, 4)], "k string, x int, y int")
    failed = {(r["k"], r["failed_column"]) for r in quality.not_null(df, ["k", "x", "y"], ["k"]).collect()}
    assert failed == {("a", "y"), (None, "k")}
    assert [tuple(r) for r in quality.unique(df, "k").collect()] == [("a", 2)]
    assert [r["x"] for r in quality.accepted_values(df, "x", [1], ["x"]).collect()] == [2]
    parent = spark.createDataFrame([("a",)], "k string")
    assert quality.relationships(df.select("k"), parent, ["k"]).count() == 0


def test_display_terms(spark):
    rxterms = spark.createDataFrame(
        [("1", "Drug (Oral Pill)", "drug", "10 mg", "Tab", None, None), ("1", "Drug (Oral Pill)", "drug", "10 mg", "Tab", None, None),
         ("2", "Old (Oral)", None, "5 mg", "Cap", None, "Y"), ("3", "Hidden", None, "1 mg", "Cap", "Y", None)],
        "rxcui string, display_name string, display_name_synonym string, strength string, new_dose_form string, "
        "suppress_for string, is_retired string",
    )
    assert [tuple(r) for r in terminology.display_names(rxterms).collect()] == [("Drug (Oral Pill)", "drug")]
    assert [tuple(r) for r in terminology.display_strengths(rxterms).collect()] == [("1", "Drug (Oral Pill)", "10 mg Tab")]


def test_beneficiary_costs(spark):
    channels = coverage.CHANNELS
    fields = ["contract_id", "plan_id", "segment_id", "coverage_level", "tier", "days_supply"]
    for ch in channels:
        fields += [f"cost_type_{ch}", f"cost_amt_{ch}", f"cost_min_amt_{ch}", f"cost_max_amt_{ch}"]
    fields += ["tier_specialty_yn", "ded_applies_yn"]
    row = ["H1", "001", "0", "3", "2", "4"] + ["1", "10.5", "", "x"] * 4 + ["N", "Y"]
    odd = ["H1", "001", "0", "9", "2", "7"] + ["5", None, None, None] * 4 + [None, None]
    df = spark.createDataFrame([row, odd], ", ".join(f"{f} string" for f in fields))
    first, second = coverage.beneficiary_costs(df).collect()
    assert (first["coverage_level"], first["days_supply"], first["cost_type_pref"]) == ("catastrophic", "60", "copay")
    assert first["cost_amt_mail_nonpref"] == Decimal("10.50") and first["cost_max_amt_pref"] is None
    assert (second["coverage_level"], second["days_supply"], second["cost_type_pref"]) == (None, None, None)


def test_build_and_export_marts(spark, data_root):
    from medlake.plans import marts

    folder = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="medlake-marts-test-")
    chosen = ["pack_size", "gtins", "all_ndc_descriptions"]
    built = {r["mart_name"]: r["row_count"] for r in marts.build_marts(spark, folder, os.path.join(root, "marts"), chosen).collect()}
    written = spark.read.parquet(os.path.join(root, "marts", "gtins"))
    assert built["gtins"] == written.count() == marts.MARTS["gtins"](spark, folder).count()
    assert written.schema["gtin14"].metadata["comment"]
    exported = marts.export_marts(spark, os.path.join(root, "marts"), os.path.join(root, "out"), dt.date(2026, 1, 5), chosen)
    assert exported.count() == len(chosen) * 4
    back = spark.read.option("header", True).csv(os.path.join(root, "out", "latest", "gtins", "csv"))
    assert back.count() == built["gtins"]
    assert spark.read.parquet(os.path.join(root, "out", "2026-01-05", "pack_size", "parquet")).count() == built["pack_size"]


def test_failed_check_keeps_the_published_mart(spark, monkeypatch, tmp_path):
    from medlake.plans import marts

    monkeypatch.setattr(marts, "MARTS", {"codes": lambda session, folder: session.createDataFrame([(folder,), (folder,)], "code string")})
    monkeypatch.setattr(marts, "MART_CHECKS", {})
    marts.build_marts(spark, "good", str(tmp_path))
    monkeypatch.setattr(marts, "MART_CHECKS", {"codes": (["code"], ["code"])})
    with pytest.raises(marts.MartCheckError):
        marts.build_marts(spark, "repeated", str(tmp_path))
    assert {row.code for row in spark.read.parquet(str(tmp_path / "codes")).collect()} == {"good"}


def test_conform_source(spark):
    from medlake.operators.conform import conform_source

    df = spark.createDataFrame([("1234-5678-90", "2.50", "x"), ("bad", "n/a", "y")], "NDC string, Price string, other string")
    out = conform_source(df, {"ndc": "NDC", "price": "Price"}, ndc_column="NDC", types={"price": "decimal(10,2)"}).collect()
    assert [tuple(r) for r in out] == [("1234-5678-90", Decimal("2.50"), "01234567890"), ("bad", None, None)]


def test_large_tables_are_exported_in_several_files(spark, data_root, monkeypatch, tmp_path):
    from medlake.plans import marts

    listed = spark.createDataFrame([("nadac_prices", True)], "table_name string, has_data boolean")
    monkeypatch.setattr(marts.quality_jobs, "data_availability", lambda spark, folder: listed)
    folder = os.path.join(data_root, "sf0.01")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        exported = marts.export_populated_tables(spark, folder, str(tmp_path)).first()
    finally:
        spark.conf.set(size, before)
    assert exported.row_count == spark.read.parquet(os.path.join(folder, "nadac_prices.parquet")).count()
    assert len(list((tmp_path / "nadac_prices").glob("part-*.csv"))) > 1


def test_marts_are_built_at_the_same_time(spark, monkeypatch, tmp_path):
    import threading

    from medlake.plans import marts

    both_begun = threading.Barrier(2, timeout=60)

    def mart(session, folder):
        both_begun.wait()
        return session.createDataFrame([(folder,)], "code string")

    monkeypatch.setattr(marts, "MARTS", {"first": mart, "second": mart})
    built = marts.build_marts(spark, "any", str(tmp_path)).collect()
    assert [tuple(row) for row in built] == [("first", 1), ("second", 1)]
