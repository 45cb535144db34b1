"""Terminology operators on one small made-up graph whose results were worked out by hand.

Tablet 21 holds alpha (1) as its salt (4); capsule 22 holds alpha and beta (2), together
the multiple ingredient 3; tablet 23 lacks its edge to an ingredient form; pack 31 holds 21
and 22.  Brand tablet 41 (brand name 51) is sold as 21, brand capsule 43 (53) as 22 and
brand pack 42, which holds 41 and the generic 22, as 31.  Brand name 52 is on no drug.
"""

import pytest
from medlake.operators import terminology as t

CONCEPTS = {
    "1": ("IN", "alpha"), "2": ("IN", "beta"), "3": ("MIN", "alpha / beta"), "4": ("PIN", "alpha sodium"),
    "11": ("SCDC", "alpha 10 MG"), "12": ("SCDC", "beta 5 MG"),
    "21": ("SCD", "alpha 10 MG Oral Tablet"), "22": ("SCD", "alpha 10 MG / beta 5 MG Oral Capsule"), "23": ("SCD", "beta 5 MG Oral Tablet"),
    "31": ("GPCK", "{tablet / capsule} Pack"),
    "41": ("SBD", "alpha 10 MG Oral Tablet [Brandix]"), "42": ("BPCK", "{tablet / capsule} Pack [Duopack]"), "43": ("SBD", "alpha / beta Oral Capsule [Duo]"),
    "51": ("BN", "Brandix"), "52": ("BN", "Unused"), "53": ("BN", "Duo"),
    "61": ("SCDF", "alpha Oral Tablet"), "62": ("SCDF", "alpha / beta Oral Capsule"),
    "71": ("DF", "Oral Tablet"), "72": ("DF", "Oral Capsule"), "81": ("DFG", "Oral Product"),
}
# a -name-> b
EDGES = {
    "consists_of": ["21 11", "22 11", "22 12", "23 12"],
    "constitutes": ["11 21", "11 22", "12 22", "12 23"],
    "has_ingredient": ["11 1", "12 2", "41 51", "43 53"],
    "has_ingredients": ["22 3"],
    "has_part": ["3 1", "3 2"],
    "precise_ingredient_of": ["4 11"],
    "has_dose_form": ["21 71", "22 72", "23 71"],
    "isa": ["21 61", "22 62", "71 81", "72 81"],
    "contains": ["31 21", "31 22", "42 41", "42 22"],
    "tradename_of": ["41 21", "42 31", "43 22", "51 1", "53 1", "53 2"],
    "ingredient_of": ["51 41", "53 43"],
}
# concept, attribute, value, suppress flag
ATTRIBUTES = [
    ("11", "RXN_BOSS_STRENGTH_NUM_VALUE", "10", "N"), ("11", "RXN_BOSS_STRENGTH_NUM_VALUE", "10", "N"), ("11", "RXN_BOSS_STRENGTH_NUM_UNIT", "MG", "N"),
    ("11", "RXN_STRENGTH", "10 MG", "N"), ("21", "RXN_AVAILABLE_STRENGTH", "10 MG", "N"),
    ("21", "NDC", "00001000101", "N"), ("21", "NDC", "00001000101", "N"), ("41", "NDC", "00001000102", "O"), ("42", "NDC", "00002000201", "N"),
    ("1", "NDC", "00009000901", "N"), ("21", "DHJC", "J0001", "N"), ("41", "DHJC", "j0002", "N"),
]


@pytest.fixture(scope="module")
def graph(spark):
    atoms = [(c, f"a{c}", "RXNORM", tty, c, name, "O" if c == "52" else "N", None if c == "23" else "4096") for c, (tty, name) in CONCEPTS.items()]
    atoms += [("21", "a21p", "RXNORM", "PSN", "21", "alpha 10 MG tablet", "N", "4096"), ("900", "a900", "MTHSPL", "DP", "1-2", "label product", "N", None),
              ("1", "a901", "MTHSPL", "SU", "UNII1", "ALPHA", "N", None), ("21", "a21x", "OTHER", "SCD", "21", "not of the terminology", "N", "4096")]
    edges = [(b, f"a{b}", a, f"a{a}", name, "RXNORM") for name, pairs in EDGES.items() for a, b in map(str.split, pairs)]
    edges += [edges[0], ("62", "a62", "23", "a23", "isa", "OTHER"), (None, "a901", None, "a900", "has_active_ingredient", "MTHSPL")]
    attributes = [(c, f"a{c}", "RXNORM", name, value, flag, "4096", c) for c, name, value, flag in ATTRIBUTES]
    attributes += [("41", "a41", "VANDF", "NDC", "0001-0001-03", "N", None, "41"), ("21", "a21", "ELSEWHERE", "NDC", "00001000199", "N", None, "21")]
    text = " string, ".join
    return (
        spark.createDataFrame(atoms, text(["rxcui", "rxaui", "sab", "tty", "code", "str", "suppress", "cvf"]) + " string"),
        spark.createDataFrame(edges, text(["rxcui1", "rxaui1", "rxcui2", "rxaui2", "rela", "sab"]) + " string"),
        spark.createDataFrame(attributes, text(["rxcui", "rxaui", "sab", "atn", "atv", "suppress", "cvf", "code"]) + " string"),
    )


def pairs(text):
    """Rows written as words; a dot stands for null."""
    return sorted((tuple(None if w == "." else w for w in row.split()) for row in text.split(",")), key=repr)


def rows(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=repr)


@pytest.mark.parametrize(("job", "tables", "columns", "expected"), [
    (t.brand_products, "ar", "rxcui clinical_product_rxcui", "41 21, 42 31, 43 22"),
    (t.all_products, "ar", "rxcui clinical_product_rxcui", "21 21, 22 22, 23 23, 31 31, 41 21, 42 31, 43 22"),
    (t.product_component_links, "ar", "side product_rxcui component_rxcui",
     "clinical 21 21, clinical 22 22, clinical 23 23, clinical 31 21, clinical 31 22, brand 41 41, brand 43 43, brand 42 41, brand 42 22"),
    (t.clinical_components, "ar", "rxcui ingredient_rxcui dose_form_rxcui ingredient_dose_form_rxcui", "21 1 71 61, 22 3 72 62"),
    (t.brand_components, "ar", "rxcui clinical_product_component_rxcui brand_rxcui", "41 21 51, 43 22 53, 22 22 ."),
    (t.brands, "ar", "rxcui ingredient_rxcui", "51 1, 53 3"),
    (t.ingredient_components, "ar", "ingredient_rxcui ingredient_component_rxcui", "1 1, 2 2, 3 1, 3 2"),
    (t.ingredient_strengths, "at", "rxcui numerator_value numerator_unit denominator_value", "11 10 MG ., 12 . . ."),
    (t.ingredient_strength_links, "ar", "clinical_product_component_rxcui ingredient_component_rxcui ingredient_strength_rxcui",
     "21 1 11, 22 1 11, 22 2 12, 23 2 12"),
    (t.precise_ingredient_links, "ar", "ingredient_strength_rxcui precise_ingredient_rxcui", "11 4"),
    (t.dose_form_group_links, "ar", "dose_form_rxcui dose_form_group_rxcui", "71 81, 72 81"),
    (t.ndc_attributes, "t", "rxcui ndc11 sab",
     "21 00001000101 RXNORM, 21 00001000101 RXNORM, 41 00001000102 RXNORM, 42 00002000201 RXNORM, 1 00009000901 RXNORM, 41 00001000103 VANDF"),
    (t.ndcs_to_products, "art", "ndc product_rxcui clinical_product_rxcui", "00001000101 21 21, 00001000102 41 21, 00002000201 42 31"),
    (t.all_ndcs_to_rxcuis, "at", "ndc11 rxcui", "00001000101 21, 00001000102 41, 00001000103 41, 00002000201 42"),
    (t.product_hierarchy, "art",
     "clinical_product_rxcui clinical_product_component_rxcui ingredient_rxcui ingredient_component_rxcui ingredient_strength_rxcui precise_ingredient_rxcui",
     "21 21 1 1 11 4, 22 22 3 1 11 4, 22 22 3 2 12 ., 23 23 . . . ., 31 21 1 1 11 4, 31 22 3 1 11 4, 31 22 3 2 12 ."),
    (t.product_ingredient_ids, "ar", "clinical_product_rxcui ingredient_component_rxcui", "21 1, 22 1, 22 2, 31 1, 31 2"),
    (t.clinical_products_to_ndcs, "art", "clinical_product_rxcui clinical_product_component_rxcui ingredient_rxcui brand_product_rxcui ndc",
     "21 21 1 . 00001000101, 21 21 1 41 00001000102, 22 22 3 . ., 23 23 . . ., 31 21 1 42 00002000201, 31 22 3 42 00002000201"),
    (t.label_substances, "ar", "role ndc9 product_rxcui substance_unii substance_rxcui", "active_ingredient 000010002 900 UNII1 1"),
], ids=lambda value: getattr(value, "__name__", None))
def test_worked_by_hand(graph, job, tables, columns, expected):
    found = job(*[graph["art".index(table)] for table in tables])
    assert rows(found, *columns.split()) == pairs(expected)


def test_ingredients_of_a_pack_as_text(graph):
    atoms, rels, _ = graph
    found = {r.clinical_product_rxcui: r for r in t.product_ingredients(atoms, rels).collect()}
    assert found["31"].ingredient_name == "alpha | alpha / beta" and found["31"].dose_form_rxcui == "71 | 72"
    assert found["31"].clinical_product_component_rxcui == "21 | 22" and found["31"].ingredient_dose_form_rxcui == "61 | 62"
    assert found["23"].ingredient_rxcui is None and found["23"].clinical_product_component_rxcui == "23"


def test_flags_and_kinds(graph):
    found = {(r.kind, r.rxcui): (r.active, r.prescribable) for r in t.concepts_by_type(graph[0]).collect()}
    assert found["clinical_products", "23"] == (True, False) and found["products", "42"] == (True, True)
    assert {rxcui for kind, rxcui in found if kind == "ingredients"} == {"1", "2", "3"}
    assert not any(rxcui == "52" for _, rxcui in found)


def test_procedure_codes(graph):
    atoms, _, attributes = graph
    found = rows(t.hcpcs_products(atoms, attributes), "rxcui", "hcpcs_code", "drug_name")
    assert found == [("21", "J0001", "alpha 10 MG Oral Tablet"), ("21", "J0001", "not of the terminology")]
