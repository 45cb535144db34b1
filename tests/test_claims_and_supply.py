"""Claims, price levels, name matches and supply against hand-worked rows and direct computations.  All rows are made up."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from medlake.operators import name_matching
from medlake.operators.claims import interaction_alerts, price_claims
from medlake.operators.name_matching import match_unmapped_codes
from medlake.operators.safety import supply_risk

DAY = dt.date(2024, 1, 31)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def rows_of(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=repr)


def test_claims_get_the_price_of_their_day(spark):
    history = spark.createDataFrame(
        [("A", day(0), day(40), 2.0, "EA"), ("A", day(41), day(41), 3.0, "EA"), ("A", day(60), day(59), 9.0, "EA"), ("B", day(0), day(400), 1.0, None)],
        "ndc string, start_date date, end_date date, nadac_per_unit double, pricing_unit string",
    )
    claims = [(1, "A", day(-1), 1.0), (2, "A", day(0), 2.0), (3, "A", day(40), None), (4, "A", day(41), 2.0), (5, "A", day(60), 1.0),
              (6, "B", day(399), 5.0), (7, None, day(1), 1.0), (8, "B", None, 1.0), (9, "C", day(1), 1.0), (2, "A", day(0), 2.0)]
    priced = price_claims(spark.createDataFrame(claims, "id int, ndc string, fill_date date, quantity double"), history)
    found = [(r.id, r.start_date, r.acquisition_cost) for r in priced.collect()]
    assert sorted(found, key=repr) == sorted([
        (1, None, None), (2, day(0), 4.0), (2, day(0), 4.0), (3, day(0), None), (4, day(41), 6.0), (5, None, None),
        (6, day(0), 5.0), (7, None, None), (8, None, None), (9, None, None),
    ], key=repr)


def test_interaction_alerts_equal_counting_days(spark):
    rng = random.Random(5)
    supplies = {"A": ["x"], "B": ["y"], "C": ["x", "z"], "D": []}
    pairs = [("x", "y"), ("y", "x"), ("x", "z")]
    claims = [(rng.randrange(6), rng.choice("ABCD"), day(rng.randrange(400))) for _ in range(90)]
    taken: dict = {}
    for patient, ndc, filled in claims:
        for ingredient in supplies[ndc]:
            taken.setdefault((patient, ingredient), set()).update(filled + dt.timedelta(i) for i in range(30))
    expected = []
    for patient in range(6):
        for a, b in pairs:
            days = taken.get((patient, a), set()) & taken.get((patient, b), set())
            if days:
                expected.append((patient, a, b, min(days), max(days), len(days)))
    claims += claims[:9] + [(None, "A", day(1)), (1, None, day(1)), (1, "A", None)]
    found = interaction_alerts(
        spark.createDataFrame(claims, "patient long, ndc string, fill_date date"),
        spark.createDataFrame([(n, i) for n, own in supplies.items() for i in own], "ndc string, ingredient_rxcui string"),
        spark.createDataFrame(pairs, "ingredient_rxcui string, interacting_rxcui string"),
    )
    assert rows_of(found) == sorted(expected, key=repr)


def test_descriptions_match_the_most_similar_name_of_equal_strength(spark):
    names = [("1", "alpha 5 MG Oral Tablet"), ("2", "alpha 50 MG Oral Tablet"), ("3", "ALPHA 5 MG Oral Tablet [Brand]"), ("4", "beta 5 MG Oral Tablet"),
             ("5", "Tablet, Oral: alpha 5 mg"), ("6", "saline"), ("7", None)]
    current = [("n1", "Tablet ALPHA alpha 5 MG", None), ("n2", "GAMMA 7 MG", None), ("n3", None, None), ("n4", "alpha 5 MG", "1"), ("n5", "Saline flush", None), ("n6", "gauze", None)]
    found = match_unmapped_codes(
        spark.createDataFrame(current, "ndc string, nadac_description string, product_rxcui string"), spark.createDataFrame(names, "product_rxcui string, name string")
    ).collect()
    weight = lambda n: 1 + math.log(7 / (n + 1))  # six names
    expected = {("n1", "1"), ("n1", "5"), ("n2", None), ("n3", None), ("n5", "6"), ("n6", None)}
    assert {(r.ndc, r.product_rxcui) for r in found} == expected and len(found) == len(expected)
    similarity = {r.ndc: r.similarity for r in found}
    shared = weight(4) + weight(4) + weight(5) + weight(5)  # alpha, 5, MG, TABLET
    assert similarity["n1"] == pytest.approx(shared / (shared + weight(5))) and similarity["n5"] == pytest.approx(weight(1) / (weight(1) + weight(0)))


def test_supply_outside_shortages_and_ongoing_recalls(spark):
    code = lambda i: f"0000100010{i}"
    packages = [(code(i), name) for i, name in enumerate(["Acme ", "ACME", " ", None, "Beta"])] + [(code(0), "acme"), (None, "Other")]
    products = [(code(i), "p1") for i in range(5)] + [(code(4), "p2"), (code(1), None), (code(4), "p2")]
    recalls = [("r1", "Ongoing", f"NDC {code(1)}, {code(1)}", None), ("r2", "Terminated", f"NDC {code(0)}", None), ("r3", "Ongoing", None, {"package_ndc": [code(2)], "application_number": ["a", "b"]})]
    found = supply_risk(
        spark.createDataFrame(packages, "ndc11 string, labelername string"),
        spark.createDataFrame(products, "ndc string, clinical_product_rxcui string"),
        spark.createDataFrame([(code(4), "affected"), (code(4), "affected"), (code(0), "available"), (None, "affected")], "ndc_11 string, ndc_type string"),
        spark.createDataFrame(recalls, "recall_number string, status string, product_description string, openfda map<string,array<string>>"),
    )
    assert rows_of(found) == [("p1", 5, 2, 1, 2, 2, 1), ("p2", 1, 1, 1, 0, 0, 0)]


def test_many_names_of_one_strength_are_matched_without_comparing_all(spark):
    drug = lambda i: "drug" + "".join(chr(97 + int(digit)) for digit in str(i))
    forms = ["TABLET", "CAPSULE", "ORAL TABLET"]
    names = [(str(i), f"{drug(i // 2)} 5 MG {forms[i % 3]}") for i in range(450)]
    described = [f"{drug(i)} 5 MG {forms[i % 2]}" for i in range(200, 260)]  # from 225 on no name has the drug
    current = spark.createDataFrame([(text, text, None) for text in described], "ndc string, nadac_description string, product_rxcui string")
    found = match_unmapped_codes(current, spark.createDataFrame(names, "product_rxcui string, name string")).collect()

    words = {text: set(text.upper().split()) for text in [*described, *(name for _, name in names)]}
    count = Counter(word for _, name in names for word in words[name])
    weight = lambda some: sum(1 + math.log((len(names) + 1) / (count[word] + 1)) for word in some)
    expected = set()
    for text in described:
        alike = {rxcui: weight(words[text] & words[name]) / weight(words[text] | words[name]) for rxcui, name in names}
        expected |= {(text, rxcui) for rxcui, value in alike.items() if value >= max(alike.values()) - 1e-9}
    assert {(r.ndc, r.product_rxcui) for r in found} == expected and len(found) == len(expected)

    weighted = lambda texts, text: spark.createDataFrame(
        [("5", t, [(word, 1.0) for word in sorted(words[t])]) for t in texts], f"digits string, {text} string, {text}_words array<struct<word string, weight double>>"
    )
    named = weighted([name for _, name in names], "name")
    assert name_matching._sharing_rare_words(weighted(described, "description"), named, name_matching._common_words(named)).count() <= 2 * len(described)


def test_interacting_drugs_are_looked_up_only_for_those_taken_together(spark):
    claims = spark.createDataFrame([(1, "a", DAY), (1, "b", DAY)], "patient long, ndc string, fill_date date")
    ingredients = spark.createDataFrame([("a", "1"), ("b", "2")], "ndc string, ingredient_rxcui string")
    interactions = spark.createDataFrame([("1", str(i)) for i in range(2, 500)], "ingredient_rxcui string, interacting_rxcui string")
    alerts = interaction_alerts(claims, ingredients, interactions)
    assert rows_of(alerts) == [(1, "1", "2", DAY, day(29), 30)]
    joins = [line for line in alerts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert len(joins) == 2 and sum("interacting_rxcui" in line and " AND " in line for line in joins) == 1
