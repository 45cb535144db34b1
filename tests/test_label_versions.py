"""Changes between label versions, and ingredients named in interaction texts.  All labels and names are made up."""

import os
import re
from collections import Counter

import pytest

from medlake.operators import terminology
from medlake.operators.interactions import drug_interactions, named_in_texts
from medlake.operators.label_versions import label_changes, newest_labels
from medlake.plans import labels as jobs
from medlake.sources.labels import extract_labels
from medlake.sources.tables import read_table

EXTRACTED = "set_id string, document_id string, version_number string, effective_date string, ndcs array<string>, interaction_text string"


def test_changes_follow_version_numbers(spark):
    rows = [
        ("s", "d10", "10", "20200101", ["b", "c", "c"], "same"),
        ("s", "d2", "2", "20210101", ["b", "a"], "same"),  # 2 comes before 10, whatever their dates
        ("s", "dx", None, "20220101", None, None),
        ("s", "dy", "none", "20230101", [], ""),
        ("s", "d10b", "10", "20200101", ["c", "b"], "Same"),
        ("t", "only", "1", "20200101", ["a"], "x"),
    ]
    found = {r.document_id: tuple(r)[2:] for r in label_changes(spark.createDataFrame(rows, EXTRACTED)).collect()}
    assert found == {
        "dy": ("dx", None, "20230101", [], [], True),  # no text and an empty text differ
        "d2": ("dy", 2, "20210101", ["a", "b"], [], True),
        "d10": ("d2", 10, "20200101", ["c"], ["a"], False),
        "d10b": ("d10", 10, "20200101", [], [], True),
    }


def test_newest_label(spark):
    rows = [("s", "a", "9", "20250101", [], "old"), ("s", "b", "10", "20200101", ["x"], "new"), ("s", "c", None, "20300101", [], ""), ("t", "d", None, None, None, None)]
    newest = {r.set_id: r.document_id for r in newest_labels(spark.createDataFrame(rows, EXTRACTED)).collect()}
    assert newest == {"s": "b", "t": "d"}


NAMES = [(1, "warfarin"), (1, "Warfarin sodium"), (2, "war"), (3, "folic acid"), (4, "acid"), (5, "(S)-one"), (6, "  "), (7, None), (8, "a.b"), (9, "+"), (10, r"x\Ey"), (11, "co-drug"), (12, "β-blocker")]
TEXTS = {
    "touching": "warfarins prewarfarin warfarin2 1war",
    "case": "Avoid WARFARIN.",
    "hyphen": "non-warfarin-like; Co-Drug",
    "overlap": "Folic Acid and amino acid, folic  acid",
    "signs": "the (s)-one, a.b but not axb; x\\ey",
    "plus": "a + b",
    "letters": "éwar warß ββ-blocker β-Blocker",
    "nothing": "",
}


def names_by_brute_force(text, names):
    return {
        concept for concept, name in names if name and name.strip()
        and re.search(r"(?<![^\W_])" + re.escape(name.lower()) + r"(?![^\W_])", text.lower())
    }


def test_names_in_texts(spark):
    texts = spark.createDataFrame([*TEXTS.items(), ("null", None)], "text_id string, text string")
    found = {tuple(r) for r in named_in_texts(texts, spark.createDataFrame(NAMES, "concept_id int, name string")).collect()}
    assert found == {(text_id, concept) for text_id, text in TEXTS.items() for concept in names_by_brute_force(text, NAMES)}
    assert {c for t, c in found if t == "hyphen"} == {1, 11} and {c for t, c in found if t == "overlap"} == {3, 4}
    assert not any(t == "touching" for t, _ in found)


def test_pairs_count_label_sets(spark):
    labels = spark.createDataFrame(
        [("s", "with beta", ["1", "2", "2"]), ("t", "Beta, alpha", ["1"]), ("u", "alpha", ["9"]), ("v", None, ["1"])],
        "set_id string, interaction_text string, ndcs array<string>",
    )
    ingredients = spark.createDataFrame([("1", "A"), ("2", "A"), ("2", "B")], "ndc string, ingredient_rxcui string")
    names = spark.createDataFrame([("A", "alpha"), ("B", "beta")], "concept_id string, name string")
    assert {tuple(r) for r in drug_interactions(labels, ingredients, names).collect()} == {("A", "B", 2)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_interactions_equal_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    atoms, rels, attrs = [read_table(spark, folder, t) for t in ("rxn_atoms", "rxn_rels", "rxn_attrs")]
    documents = read_table(spark, folder, "spl_labels").union(read_table(spark, folder, "spl_updates"))
    names = [(r.rxcui, r.str) for r in atoms.where("sab = 'RXNORM' and tty = 'IN'").collect()]
    products, singles = {}, {}
    for r in terminology.ndcs_to_products(atoms, rels, attrs).select("ndc", "clinical_product_rxcui").collect():
        products.setdefault(r.ndc, set()).add(r.clinical_product_rxcui)
    for r in terminology.product_hierarchy(atoms, rels, attrs).select("clinical_product_rxcui", "ingredient_component_rxcui").collect():
        singles.setdefault(r.clinical_product_rxcui, set()).add(r.ingredient_component_rxcui)
    newest = {}
    for r in extract_labels(documents).collect():
        key = (int(r.version_number) if (r.version_number or "").isdigit() else -1, r.effective_date or "", r.document_id or "")
        newest[r.set_id] = max(newest.get(r.set_id, ((-2,), None)), (key, r), key=lambda x: x[0])
    pairs = Counter()
    for _, r in newest.values():
        codes = {"".join(part.zfill(n) for part, n in zip(code.split("-"), (5, 4, 2), strict=False)) for code in r.ndcs or []}
        own = {i for code in codes for product in products.get(code, ()) for i in singles.get(product, ()) if i}
        named = names_by_brute_force(r.interaction_text or "", names)
        pairs.update((a, b) for a in own for b in named if a != b)
    found = {(r.ingredient_rxcui, r.interacting_rxcui): r.label_count for r in jobs.drug_interactions(spark, folder).collect()}
    assert len(found) > 3
    assert found == dict(pairs)
