"""Tables that switch versions, loads from declared layouts, and streams that are stopped midway.  All rows are made up."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from medlake.plans.loads import load_source_files
from medlake.sources.catalog import LAYOUTS
from medlake.streaming.label_versions_stream import LABEL_SCHEMA, LabelVersionsStream
from medlake.streaming.price_history_stream import PriceHistoryStream
from medlake.versioned import VersionedTable


def rows(table):
    return sorted(map(tuple, table.read().collect()))


def failing(frame):
    return frame.select("k", F.when(F.col("v") == "bad", F.raise_error(F.lit("stopped midway"))).otherwise(F.col("v")).alias("v"))


def test_replaced_whole(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")) == 2
    assert table.replace(table.read().withColumn("v", F.lit("b"))) == 2  # derived from itself
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(failing(spark.createDataFrame([(1, "x"), (2, "bad")], "k int, v string")))
    assert rows(table) == [(1, "b"), (1, "b")]
    assert table.replace(spark.createDataFrame([], "k int, v string")) == 0
    assert rows(table) == []


def test_only_touched_buckets_are_replaced(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), spark.createDataFrame([], "k int, v string").schema, key="k", buckets=4)
    assert rows(table) == []
    assert table.replace(spark.createDataFrame([(k, "old") for k in range(20)] + [(None, "old")], "k int, v string")) == 21
    some = spark.createDataFrame([(3, "new")], "k int, v string")
    bucket = table.buckets_of(some)
    assert len(bucket) == 1
    beside = {r.k for r in table.read(bucket).collect()} - {3}
    table.replace(table.read(bucket).where("k <> 3").union(some))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(failing(spark.createDataFrame([(k, "bad") for k in range(20)], "k int, v string")))
    table.replace(spark.createDataFrame([], "k int, v string"))
    found = {r.k: r.v for r in table.read().collect()}
    assert found.pop(3) == "new" and beside <= set(found) and set(found.values()) == {"old"}


def test_unfinished_versions_are_not_read(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path / "t"), key="k", buckets=2)
    table.replace(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    # the process ends after the rows are written and before the new version is named
    monkeypatch.setattr(VersionedTable, "_newest", lambda self: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        table.replace(spark.createDataFrame([(1, "x"), (2, "x")], "k int, v string"))
    monkeypatch.undo()
    assert rows(table) == [(1, "a"), (2, "b")]


PRICES = "ndc_description,ndc,price,effective,unit,type,otc,code,class,generic,generic_date,as_of\n"


def test_typed_load_replaces_or_fails(spark, tmp_path):
    files, target = {"nadac_prices": str(tmp_path / "prices.csv"), "unii_substances": str(tmp_path / "unii.txt")}, str(tmp_path / "tables")
    (tmp_path / "prices.csv").write_text(PRICES + '"A ""B"", C",00001000101,1.50000,01/31/2024,EA,,N,,G,,,02/07/2024\n' * 2)
    names = LAYOUTS["unii_substances"].schema.names
    (tmp_path / "unii.txt").write_bytes(("\t".join(names) + "\n" + "\t".join(["U1", "Crème “X” €"] + [""] * 23) + "\n").encode("cp1252"))
    for _ in range(2):
        assert dict(map(tuple, load_source_files(spark, files, target).collect())) == {"nadac_prices": 2, "unii_substances": 1}
    prices, substances = [VersionedTable(spark, os.path.join(target, name)) for name in files]
    line = prices.read().first()
    assert line[:5] == ('A "B", C', "00001000101", Decimal("1.50000"), dt.date(2024, 1, 31), "EA") and line.as_of_date == dt.date(2024, 2, 7)
    assert substances.read().first().display_name == "Crème “X” €"
    for broken in ("X,00001000101,cheap,01/31/2024,EA,,N,,G,,,02/07/2024\n", "X,00001000101,1.5\n", "X,,1.5,01/31/2024,EA,,N,,G,,,02/07/2024\n"):
        (tmp_path / "prices.csv").write_text(PRICES + broken)
        spark.catalog.clearCache()
        with pytest.raises(Exception, match="MALFORMED|without ndc|parse"):
            load_source_files(spark, {"nadac_prices": files["nadac_prices"]}, target)
    assert prices.read().count() == 2


def test_streams_survive_a_stop_in_the_middle_of_a_write(spark, tmp_path, monkeypatch):
    price = "'A' ndc_description, '1' ndc, cast({0} as decimal(12,5)) nadac_per_unit, date'{1}' effective_date, 'EA' pricing_unit, " \
            "'' pharmacy_type_indicator, '' otc, '' explanation_code, '' classification_for_rate_setting, " \
            "'' corresponding_generic_drug_nadac_per_unit, cast(null as date) corresponding_generic_drug_effective_date, date'{1}' as_of_date"
    document = "<document><id root='{0}'/><versionNumber value='{0}'/><effectiveTime value='2024'/></document>"
    cases = [
        (PriceHistoryStream, lambda n: spark.sql("select " + price.format(n, f"2024-01-0{n}")), lambda t: [r.nadac_per_unit for r in t.orderBy("start_date").collect()],
         [Decimal("1.00000"), Decimal("2.00000")]),
        (LabelVersionsStream, lambda n: spark.createDataFrame([("s", "z", f"{n}.xml", document.format(n))], LABEL_SCHEMA), lambda t: [r.version_number for r in t.collect()], [2]),
    ]
    for number, (kind, release, summary, expected) in enumerate(cases):
        root, source = str(tmp_path / str(number)), str(tmp_path / f"source{number}")
        release(1).coalesce(1).write.mode("append").parquet(source)
        kind(spark, source, root, buckets=2).run()
        first = summary(kind(spark, source, root, buckets=2).published())
        release(2).coalesce(1).write.mode("append").parquet(source)
        newest, calls = VersionedTable._newest, []

        def stop(self):
            calls.append(1)
            if len(calls) > 1:  # the state was read; its new rows are written but not yet named
                raise RuntimeError("stopped")
            return newest(self)

        monkeypatch.setattr(VersionedTable, "_newest", stop)
        with pytest.raises(Exception, match="stopped"):
            kind(spark, source, root, buckets=2).run()
        monkeypatch.undo()
        assert summary(kind(spark, source, root, buckets=2).published()) == first
        kind(spark, source, root, buckets=2).run()
        assert summary(kind(spark, source, root, buckets=2).published()) == expected
