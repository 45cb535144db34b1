"""Hand-worked cases and laws of the package-code functions and parsers.

The package codes and descriptions are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from medlake.functions.ndc import NDC_TARGETS, ndc_format, ndc_in_format, ndc_to_11
from medlake.operators import ndc


def _one_column(spark, values, name="ndcpackagecode"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


NORMALIZE_CASES = [
    ("1234-5678-90", "01234567890"),
    ("12345-678-90", "12345067890"),
    ("12345-6789-1", "12345678901"),
    ("12345-6789-01", "12345678901"),
    ("12345678901", "12345678901"),
    ("1234567890", None),  # ten bare digits are ambiguous
    ("12345-67890", None),
    ("1234-567890", None),
    ("", None),
    (None, None),
    ("12345-678-90 ", None),
    (" 12345-678-90", None),
    ("12345-678-90\n", None),
    ("12345678901\n", None),
    ("1234-5678-9O", None),
    ("١٢٣٤-٥٦٧٨-٩٠", None),  # non-ASCII digits are not digits here
]


def test_normalize_cases(spark):
    df = _one_column(spark, [c for c, _ in NORMALIZE_CASES])
    got = {r["ndcpackagecode"]: r["ndc11"] for r in df.select("ndcpackagecode", ndc_to_11("ndcpackagecode").alias("ndc11")).collect()}
    for code, expected in NORMALIZE_CASES:
        assert got[code] == expected, code


FORMAT_CASES = [
    ("1234567890", "10 Digit"),
    ("12345678901", "11 Digit"),
    ("1234-5678-90", "4-4-2"),
    ("12345-678-90", "5-3-2"),
    ("12345-6789-1", "5-4-1"),
    ("12345-6789-01", "5-4-2"),
    ("12345-67890", "5-5"),
    ("1234-567890", "4-6"),
    ("12345-678-90 ", "Unknown"),
    ("12345-678-90\n", "Unknown"),
    ("", "Unknown"),
    (None, "Unknown"),
    ("12-34-5", "Unknown"),
]


def test_format_cases(spark):
    df = _one_column(spark, [c for c, _ in FORMAT_CASES])
    got = dict(df.select("ndcpackagecode", ndc_format("ndcpackagecode").alias("f")).collect())
    for code, expected in FORMAT_CASES:
        assert got[code] == expected, code


def test_conversions_round_trip(spark):
    codes = ["01234567890", "12345067890", "12345678901", "00000000000", "99999999999", "12345678900"]
    df = spark.createDataFrame([(c,) for c in codes], "ndc11 string")
    converted = df.select(
        "ndc11", *[ndc_in_format("ndc11", name).alias(name) for name, _, _ in NDC_TARGETS]
    ).collect()
    for row in converted:
        for name, _, _ in NDC_TARGETS:
            if row[name] is not None:
                back = spark.createDataFrame([(row[name],)], "c string").select(ndc_to_11("c")).first()[0]
                assert back == row["ndc11"], (name, row[name])
    # 4-4-2 only holds codes whose first digit is 0
    first = {r["ndc11"]: r["4-4-2"] for r in converted}
    assert first["01234567890"] == "1234-5678-90"
    assert first["12345678901"] is None


def test_gtin_example_and_check_digit_law(spark):
    packages = _one_column(spark, ["1234-5678-90", "12345-678-90", "12345-6789-1", "12345-6789-01", None, "bad"])
    rows = {r["ndc"]: r for r in ndc.gtins(packages).collect()}
    example = rows["1234-5678-90"]
    assert example["gtin14"] == "00312345678906"
    assert example["gtin12"] == "312345678906"
    assert example["gs1_company_prefix"] == "031234"
    assert rows["12345-6789-01"]["ndc10"] is None and rows["12345-6789-01"]["gtin14"] is None
    assert "bad" not in rows and None not in rows
    for r in rows.values():
        if r["gtin14"]:
            total = sum(int(d) * (3 if i % 2 == 0 else 1) for i, d in enumerate(r["gtin14"]))
            assert total % 10 == 0


def _packages(spark, rows):
    return spark.createDataFrame(rows, "ndcpackagecode string, packagedescription string")


def test_ndc_associations_keep_text_order_and_repeats(spark):
    desc = "2 BOX in 1 CASE (1234-5678-90) / 1 KIT in 1 BOX (1234-5678-91) / ref 1234-5678-90"
    rows = ndc.ndc_associations(_packages(spark, [("1234-5678-90", desc), ("1234-5678-90", None)])).orderBy("ndc_line").collect()
    assert [(r["ndc_line"], r["ndc"]) for r in rows] == [(1, "1234-5678-90"), (2, "1234-5678-91"), (3, "1234-5678-90")]


def test_containment_closure_matches_brute_force(spark):
    # a -> b -> c, c -> a (a cycle), d -> b
    codes = {"a": "1111-1111-11", "b": "2222-2222-22", "c": "3333-3333-33", "d": "4444-4444-44"}
    edges = {("a", "b"), ("b", "c"), ("c", "a"), ("d", "b")}
    rows = []
    for outer in codes:
        inner = [codes[j] for (i, j) in sorted(edges) if i == outer]
        rows.append((codes[outer], f"1 PACK in 1 BOX ({codes[outer]}) / " + " / ".join(f"1 UNIT in 1 PACK ({c})" for c in inner)))
    closure = ndc.package_containment_closure(ndc.ndc_associations(_packages(spark, rows)))
    got = {(r["outer_ndc11"], r["inner_ndc11"]): r["depth"] for r in closure.collect()}

    def n11(c):
        return "0" + c.replace("-", "")

    expected = {}
    for start in codes:
        frontier, seen, depth = {start}, set(), 0
        while frontier:
            depth += 1
            step = {j for (i, j) in edges for f in frontier if i == f}
            for node in step:
                if node not in seen:
                    seen.add(node)
                    expected[(n11(codes[start]), n11(codes[node]))] = depth
            frontier = {n for n in step if (n11(codes[start]), n11(codes[n])) in expected and expected[(n11(codes[start]), n11(codes[n]))] == depth}
    assert got == expected
    assert got[(n11(codes["a"]), n11(codes["a"]))] == 3  # the cycle returns to a after three edges


def _python_format(code):
    import re as regex

    if code is None:
        return "Unknown"
    for name, pattern in [
        ("10 Digit", r"[0-9]{10}"), ("11 Digit", r"[0-9]{11}"), ("4-4-2", r"[0-9]{4}-[0-9]{4}-[0-9]{2}"),
        ("5-3-2", r"[0-9]{5}-[0-9]{3}-[0-9]{2}"), ("5-4-1", r"[0-9]{5}-[0-9]{4}-[0-9]"),
        ("5-4-2", r"[0-9]{5}-[0-9]{4}-[0-9]{2}"), ("5-5", r"[0-9]{5}-[0-9]{5}"), ("4-6", r"[0-9]{4}-[0-9]{6}"),
    ]:
        if regex.fullmatch(pattern, code):
            return name
    return "Unknown"


def _python_ndc11(code):
    fmt = _python_format(code)
    if fmt == "11 Digit":
        return code
    if fmt in ("4-4-2", "5-3-2", "5-4-1", "5-4-2"):
        a, b, c = code.split("-")
        return a.zfill(5) + b.zfill(4) + c.zfill(2)
    return None


def test_functions_agree_with_a_plain_implementation(spark):
    import random

    rng = random.Random(7)
    alphabet = "0123456789-- x\n"
    codes = set()
    for _ in range(600):
        if rng.random() < 0.5:
            groups = [rng.randint(1, 6) for _ in range(rng.choice([1, 2, 3]))]
            code = "-".join("".join(rng.choice("0123456789") for _ in range(g)) for g in groups)
            if rng.random() < 0.1:
                code += rng.choice([" ", "\n", "x"])
        else:
            code = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14)))
        codes.add(code)
    df = spark.createDataFrame([(c,) for c in sorted(codes)], "c string")
    got = df.select("c", ndc_format("c").alias("f"), ndc_to_11("c").alias("n")).collect()
    for row in got:
        assert row["f"] == _python_format(row["c"]), repr(row["c"])
        assert row["n"] == _python_ndc11(row["c"]), repr(row["c"])
