"""Round trips through the file readers, on files the tests write (their contents are made up)."""

import io
import os
import tempfile
import zipfile

import pytest

from medlake.sources import delimited
from medlake.sources.archives import unpack_archives


def _folder():
    return tempfile.mkdtemp(prefix="medlake-source-test-")


def test_rrf_round_trip_and_required_fields(spark):
    folder = _folder()
    path = os.path.join(folder, "RXNSAT.RRF")
    lines = [
        "1|L1|S1|A1|AUI|C1|AT1|SAT1|NDC|RXNORM|00000000001|N|4096|",
        "2|||||||||RXNORM|x|||",  # missing atn: rejected
        "3|L3|S3|A3|AUI|C3|AT3|SAT3|RXN_STRENGTH|RXNORM|5 MG/ML|O||",
    ]
    with open(path, "w") as handle:
        handle.write("\n".join(lines) + "\n")
    rows = delimited.read_rrf(spark, path, "rxn_attrs")
    assert rows.columns == delimited.RRF_COLUMNS["rxn_attrs"]
    good, bad = delimited.split_required(rows, delimited.RRF_REQUIRED["rxn_attrs"])
    assert [r["rxcui"] for r in good.orderBy("rxcui").collect()] == ["1", "3"]
    assert [r["rxcui"] for r in bad.collect()] == ["2"]
    assert good.where("rxcui = '3'").first()["atv"] == "5 MG/ML"


def test_malformed_delimited_row_fails_the_load(spark):
    folder = _folder()
    path = os.path.join(folder, "x.csv")
    with open(path, "w") as handle:
        handle.write("a,b\n1,2\n3,4,5,6\n")
    schema = delimited.string_schema(["a", "b"])
    with pytest.raises(Exception):
        delimited.read_delimited(spark, path, schema).collect()


def test_fixed_width(spark):
    folder = _folder()
    path = os.path.join(folder, "survey.txt")
    with open(path, "w") as handle:
        handle.write("0001AB  tail text\n0002C   more\n")
    df = delimited.read_fixed_width(spark, path, [("id", 0, 4), ("code", 4, 8), ("rest", 8, None)])
    assert [tuple(r) for r in df.collect()] == [("0001", "AB", "tail text"), ("0002", "C", "more")]


def test_transcode_windows_1252(spark):
    folder = _folder()
    source = os.path.join(folder, "tsv")
    os.makedirs(source)
    with open(os.path.join(source, "product.txt"), "wb") as handle:
        handle.write("name\tlabeler\nCafé tablet\tSão Labs\n".encode("cp1252"))
    out = delimited.transcode_tsv(spark, source, os.path.join(folder, "csv"))
    assert [tuple(r) for r in out.collect()] == [("Café tablet", "São Labs")]


def test_multipart(spark):
    folder = _folder()
    parts = os.path.join(folder, "parts")
    os.makedirs(parts)
    for i in range(3):
        with open(os.path.join(parts, f"network_part{i}.csv"), "w") as handle:
            handle.write("contract,pharmacy\n" + f"C{i},P{i}\n")
    df = delimited.read_multipart(spark, os.path.join(parts, "*.csv"), delimited.string_schema(["contract", "pharmacy"]))
    assert sorted(tuple(r) for r in df.collect()) == [("C0", "P0"), ("C1", "P1"), ("C2", "P2")]


def test_nested_archives(spark):
    folder = _folder()
    inner = io.BytesIO()
    with zipfile.ZipFile(inner, "w") as label:
        label.writestr("doc.xml", "<document/>")
        label.writestr("img.jpg", b"\x00")
    outer = io.BytesIO()
    with zipfile.ZipFile(outer, "w") as daily:
        daily.writestr("prescription/20240101_set-9.zip", inner.getvalue())
        daily.writestr("readme.xml", "<note/>")
    with open(os.path.join(folder, "daily.zip"), "wb") as handle:
        handle.write(outer.getvalue())
    rows = {(r["container"], r["member"], r["content"]) for r in unpack_archives(spark, folder).collect()}
    assert rows == {("20240101_set-9.zip", "doc.xml", "<document/>"), ("", "readme.xml", "<note/>")}


def test_exported_csv_keeps_quotes_and_line_breaks(spark):
    from medlake.plans import publish
    import datetime as dt

    folder = _folder()
    df = spark.createDataFrame([("a", 'say "hi"\nnext line'), ("b", "plain, with comma"), ("c", " blanks kept  ")], "k string, text string")
    publish.export_table(df, folder, "notes", dt.date(2026, 1, 5), formats=("csv",))
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(
        os.path.join(folder, "latest", "notes", "csv"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_archive_members_are_read_in_their_declared_encoding():
    from medlake.sources.zip_members import decoded

    text = '<?xml version="1.0" encoding="{}"?><a>Café</a>'
    for encoding in ("iso-8859-1", "windows-1252", "utf-8"):
        assert decoded(text.format(encoding).encode(encoding)) == text.format(encoding)
    assert decoded("<a>é</a>".encode("utf-16")) == "<a>é</a>" and decoded(b"\xff?") == "\\xff?"


def test_only_a_missing_table_counts_as_empty(spark):
    from pyspark.errors import AnalysisException

    from medlake.streaming.tables import read_or_empty

    folder = _folder()
    assert read_or_empty(spark, os.path.join(folder, "none"), "a int").count() == 0
    spark.range(3).write.parquet(os.path.join(folder, "some"))
    with pytest.raises(AnalysisException):
        read_or_empty(spark, os.path.join(folder, "some"), "a int, a int").count()
