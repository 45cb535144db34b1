"""Directory, classification, calendar and price operators on rows made up and worked out by hand."""

import datetime as dt
from decimal import Decimal

from medlake.operators import pricing, safety, terminology


def day(text):
    return dt.date.fromisoformat(text)


def rows(frame, *columns):
    return sorted(map(tuple, frame.select(*(columns or ["*"])).collect()), key=repr)


PRODUCT = "directory string, productid string, substancename string, active_numerator_strength string, active_ingred_unit string, pharm_classes string"


def test_release_calendar(spark):
    dates = [(day("2024-01-03"),), (day("2024-01-02"),), (day("2024-01-02"),), (day("2024-07-31"),), (None,)]
    found = pricing.release_calendar(spark.createDataFrame(dates, "as_of_date date"))
    assert rows(found, "date", "release_date", "quarter", "quarter_start", "previous_month_start", "month_code") == [
        (day("2024-01-02"), day("2023-12-27"), 1, day("2024-01-01"), day("2023-12-01"), "202401"),  # a Tuesday
        (day("2024-01-03"), day("2024-01-03"), 1, day("2024-01-01"), day("2023-12-01"), "202401"),
        (day("2024-07-31"), day("2024-07-31"), 3, day("2024-07-01"), day("2024-06-01"), "202407"),
    ]


def test_class_levels_climb_by_prefix_and_stop_at_a_gap(spark):
    codes = {"A": "1", "A02": "2", "A02B": "3", "A02BC": "4", "A02BC01": "5", "B03XC": "4", "B03XC07": "5", "C01": None}
    atoms = [(f"r{code}", code, f"name {code}", "ATC", "IN" if level == "5" else f"ATC{level}") for code, level in codes.items()]
    atoms += [atoms[4], ("r0", "A02BC01", "skipped", "ATC", "RXN_PT"), ("r9", "A02BC01", "other", "RXNORM", "IN")]
    attributes = [(code, "ATC_LEVEL", level) for code, level in codes.items() if level]
    found = terminology.atc_hierarchy(
        spark.createDataFrame(atoms, "rxcui string, code string, str string, sab string, tty string"), spark.createDataFrame(attributes, "code string, atn string, atv string")
    )
    assert rows(found, "atc_5_code", "atc_4_code", "atc_3_code", "atc_2_code", "atc_1_name", "ingredient_rxcui") == [
        ("A02BC01", "A02BC", "A02B", "A02", "name A", "rA02BC01"), ("B03XC07", "B03XC", None, None, None, "rB03XC07"),
    ]


def test_flags_are_null_where_a_substance_is_not_listed(spark):
    names = ["unii", "display_name", "rxcui", "pubchem", "rn", "ncit", "ncbi", "dailymed"]
    substances = spark.createDataFrame([(u, *["x"] * 7) for u in "GDN"], ", ".join(f"{n} string" for n in names))
    listed = [spark.createDataFrame([(u,), (u,)], "unii string") for u in "GD"]
    assert rows(safety.flag_substances(substances, *listed), "unii", "is_gluten", "gluten_count", "is_dye", "dye_count") == [
        ("D", None, None, True, 1), ("G", True, 1, None, None), ("N", None, None, None, None),
    ]


def test_prices_with_products_and_recency(spark):
    lines = [  # code, price, effective date, release
        ("1", "2.00000", "2025-01-01", "2025-01-08"), ("1", "3.00000", "2025-11-01", "2025-12-31"), ("2", "5.00000", "2025-01-01", "2025-01-08"),
    ]
    prices = spark.createDataFrame(
        [(f"drug {c}", c, Decimal(p), day(e), "EA", day(r)) for c, p, e, r in [*lines, lines[1]]],
        "ndc_description string, ndc string, nadac_per_unit decimal(12,5), effective_date date, pricing_unit string, as_of_date date",
    )
    products = spark.createDataFrame(
        [("1", "41", "Brand", "SBD", "21", "Generic", "SCD", True, True)],
        "ndc string, product_rxcui string, product_name string, product_tty string, clinical_product_rxcui string, clinical_product_name string, "
        "clinical_product_tty string, active boolean, prescribable boolean",
    )
    enriched = pricing.enrich_prices(pricing.price_history(prices), prices, products, today=day("2026-01-05"))
    columns = ["ndc", "start_date", "dollar_change", "brand_vs_generic", "is_last_price", "is_from_current_release"]
    found = rows(enriched, *columns)
    assert [(r[0], r[1], r[3], r[4], r[5]) for r in found] == [
        ("1", day("2025-01-01"), "brand", False, False), ("1", day("2025-11-01"), "brand", True, True), ("2", day("2025-01-01"), "unknown", True, False),
    ]
    assert found[1][2] == 1
    assert rows(enriched.where("ndc = '1'"), "end_date", "is_within_30_days", "is_within_90_days") == [
        (day("2025-10-31"), False, True), (day("2026-01-06"), True, True),  # a release counts until the day before the next
    ]
    assert rows(pricing.current_prices(enriched), "ndc", "nadac_per_unit", "product_rxcui") == [("1", Decimal(3), "41"), ("2", Decimal(5), None)]


def test_price_corrected_within_its_first_week(spark):
    lines = [("b", "9.00000", "2025-01-08"), ("a", "9.00000", "2025-01-08"), ("c", "4.00000", "2025-01-15"), ("d", "4.00000", "2025-01-15")]
    prices = spark.createDataFrame(
        [(d, "1", Decimal(p), day("2025-01-01"), "EA", day(r)) for d, p, r in lines],
        "ndc_description string, ndc string, nadac_per_unit decimal(12,5), effective_date date, pricing_unit string, as_of_date date",
    )
    found = rows(pricing.price_history(prices), "nadac_description", "nadac_per_unit", "end_date", "is_last_price", "change_type")
    # the price seen first comes first and ends before it starts; of equally new descriptions the lowest names the code
    assert found == [("c", Decimal(4), day("2025-01-21"), True, -1), ("c", Decimal(9), day("2024-12-31"), False, None)]
