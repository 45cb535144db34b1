"""Planted values come back out of label documents, saved pages and saved responses.

All documents, pages and responses below are made up for the tests.
"""

import datetime as dt
import json

import pyarrow as pa
from pyspark.sql import functions as F

from medlake.operators import classification, labels
from medlake.sources import label_xml, pages, responses
from medlake.sources.labels import extract_labels, rejected_labels

LABEL = """<?xml version="1.0" encoding="UTF-8"?>
<document xmlns="urn:hl7-org:v3">
<id root="doc-1"/><setId root="set-1"/><versionNumber value="3"/><effectiveTime value="20240102"/>
<author><assignedEntity><representedOrganization><id extension="111111111"/><name>Acme Repack</name>
<assignedEntity><assignedOrganization><assignedEntity><assignedOrganization>
<id extension="222" root="1.3.6.1.4.1.519.1"/><id extension="333" root="other"/><name>Plant A</name></assignedOrganization>
<performance><actDefinition><code code="C1" displayName="MANUFACTURE"/><product><manufacturedProduct><manufacturedMaterialKind><code code="1234-5678"/></manufacturedMaterialKind></manufacturedProduct></product></actDefinition></performance>
<performance><actDefinition><code code="C2" displayName="LABEL"/></actDefinition></performance>
<performance><actDefinition><code code="C1" displayName="MANUFACTURE"/><product><manufacturedProduct><manufacturedMaterialKind><code code="1234-9999"/></manufacturedMaterialKind></manufacturedProduct></product></actDefinition></performance>
</assignedEntity></assignedOrganization></assignedEntity>
</representedOrganization></assignedEntity></author>
<component><structuredBody>
<component><section><id root="s1"/><code code="48780-1"/><subject><manufacturedProduct><manufacturedProduct>
<asContent><containerPackagedProduct><code code="1234-5678-01" codeSystem="2.16.840.1.113883.6.69"/></containerPackagedProduct></asContent>
<asContent><containerPackagedProduct><code code="1234-5678-02" codeSystem="2.16.840.1.113883.6.69"/></containerPackagedProduct></asContent>
<asContent><containerPackagedProduct><code code="X" codeSystem="other"/></containerPackagedProduct></asContent>
<asEquivalentEntity><code code="C64637"/><definingMaterialKind><code code="9999-0001"/></definingMaterialKind></asEquivalentEntity>
<subjectOf><approval><id extension="ANDA000001"/><code displayName="ANDA"/></approval></subjectOf>
</manufacturedProduct></manufacturedProduct></subject></section></component>
<component><section><id root="s2"/><code code="34073-7"/><text>Avoid <b>grapefruit</b>.</text></section></component>
<component><section><id root="s3"/><code code="42229-5"/><text>Distributor: Acme</text></section></component>
<component><section><id root="s4"/><code code="42229-5"/><text>Manufactured by: Plant A</text></section></component>
<component><section><id root="p1"/><code code="51945-4"/><text>NDC 1234–5678–01 and NDC 1234 - 5678 - 02, lot 1111-2222-33</text>
<component><observationMedia ID="M1"><value><reference value="a-1234-5678-01.jpg"/></value></observationMedia></component>
<component><observationMedia ID="M2"><value><reference value="b.jpg"/></value></observationMedia></component></section></component>
<component><section><id root="p2"/><code code="51945-4"/><text>second panel<renderMultiMedia referencedObject="M9"/></text></section></component>
<component><section><id root="s9"/><code code="00000-0"/><component><observationMedia ID="M9"><value><reference value="c.jpg"/></value></observationMedia></component></section></component>
</structuredBody></component></document>"""


def test_label_parser_returns_planted_values():
    record = label_xml.parse_label(LABEL)
    assert (record["document_id"], record["set_id"], record["version_number"], record["effective_date"]) == (
        "doc-1", "set-1", "3", "20240102")
    assert (record["market_status"], record["application_number"]) == ("ANDA", "ANDA000001")
    assert record["ndcs"] == ["1234-5678-01", "1234-5678-02"]
    assert record["interaction_text"] == "Avoid grapefruit."
    assert record["organization_texts"] == ["Manufactured by: Plant A"]  # the first phrase found wins
    first, second = record["panels"]
    assert first["id"] == "p1" and [m["image"] for m in first["media"]] == ["a-1234-5678-01.jpg", "b.jpg"]
    assert second["media"] == [{"image_id": "M9", "image": "c.jpg"}]  # resolved by reference
    repacker, plant = record["organizations"]
    assert (repacker["dun"], repacker["org_type"], repacker["sources"]) == ("111111111", "Repacker", ["9999-0001"])
    assert (plant["dun"], plant["org_type"]) == ("222/333", "Functioner")
    assert plant["activities"] == [
        {"activity": "MANUFACTURE", "items": ["1234-5678", "1234-9999"]},
        {"activity": "LABEL", "items": []},
    ]


def _labels_df(spark, docs):
    return spark.createDataFrame(docs, "set_id string, zip_file string, xml_file string, xml_content string")


def test_label_tables_from_planted_document(spark):
    docs = [("set-1", "20240102_set-1.zip", "doc-1.xml", LABEL)] * 2  # a repeated row counts once
    extracted = extract_labels(_labels_df(spark, docs))
    assert extracted.count() == 1
    panel_codes = labels.label_panel_ndcs(extracted).orderBy("panel_line", "ndc_rank").collect()
    assert [(r["panel_line"], r["ndc"], r["ndc_rank"]) for r in panel_codes] == [(1, "1234-5678-01", 1), (1, "1234-5678-02", 2)]
    images = labels.ndcs_to_label_images(extracted).collect()
    assert {(r["ndc"], r["image_file"]) for r in images} == {("1234-5678-01", "a-1234-5678-01.jpg"), ("1234-5678-02", "b.jpg")}
    orgs = labels.label_organizations(extracted).collect()
    assert [(r["org_type"], r["activity"], r["item"]) for r in orgs] == [
        ("Repacker", None, None), ("Functioner", "MANUFACTURE", "1234-5678"), ("Functioner", "MANUFACTURE", "1234-9999"),
        ("Functioner", "LABEL", None)]
    metrics = labels.label_organization_metrics(
        labels.label_headers(extracted), labels.label_organizations(extracted), labels.label_organization_text(extracted)
    ).first()
    assert (metrics["functioner_count"], metrics["labeler_count"], metrics["repacker_count"], metrics["count"]) == (1, 0, 1, 2)
    assert (metrics["organization_text"], metrics["labeler_only"]) == ("Yes", "")


def test_malformed_label_is_reported(spark):
    docs = [("set-1", "20240102_set-1.zip", "doc-1.xml", LABEL), ("set-2", "20240102_set-2.zip", "bad.xml", "<document>")]
    assert extract_labels(_labels_df(spark, docs)).count() == 1
    rejected = rejected_labels(_labels_df(spark, docs)).collect()
    assert [r["xml_file"] for r in rejected] == ["bad.xml"] and rejected[0]["parse_error"]


def _responses(spark, rows):
    return spark.createDataFrame(
        [(s, u, dt.datetime(2025, 1, 1 + i % 20), status, body) for i, (s, u, status, body) in enumerate(rows)],
        "source string, url string, fetched_at timestamp, http_status int, body string",
    )


ATC_PAGE = """<html><body><div id="content"><p>intro</p><p><b><a>A03 CLASS</a></b><br/>
<a>A03AA01 alpha drug</a> 2.5 mg<br/><a>A03AA02 beta 10 units</a><br/><a>A03AA03</a><br/><a>B01AA01 other</a></p>
<ul><table><tr><td>ATC code</td><td>Name</td><td>DDD</td><td>U</td><td>Adm.R</td><td>Note</td></tr>
<tr><td>A03AA01</td><td>alpha drug</td><td>10</td><td>mg</td><td>O</td><td></td></tr>
<tr><td></td><td></td><td>5</td><td>mg</td><td>P</td><td>as salt</td></tr>
<tr><td></td><td></td><td>10</td><td>mg</td><td>O</td><td>again</td></tr>
<tr><td>A03AA02</td><td>beta</td><td></td><td></td><td></td><td></td></tr>
</table></ul></div></body></html>"""


def test_class_pages(spark):
    df = _responses(spark, [
        ("atc_page", "https://x/?code=A03AA&showdescription=no", 200, ATC_PAGE),
        ("atc_page", "https://x/?code=A03&showdescription=no", 500, None),
    ])
    children = {(r["atc_code"], r["atc_name"], r["atc_level"]) for r in pages.atc_children_from_pages(df).collect()}
    assert children == {("A03AA01", "alpha drug", 5), ("A03AA02", "beta", 5), ("A03AA03", "N/A", 5)}
    doses = {tuple(r) for r in pages.ddd_from_pages(df).collect()}
    assert doses == {("A03AA01", "alpha drug", "10", "mg", "O", ""), ("A03AA01", "alpha drug", "5", "mg", "P", "as salt")}


INDEX = '<html><body><table id="1_dsGridView"><tr><td><a href="Detail.aspx?id=7">Drug X</a></td></tr></table></body></html>'
DETAIL = """<html><body><div id="1_lblReason"><ul><li>demand</li></ul></div>
<div id="1_lblProducts"><ul><li>Drug (a, b), Maker, 5 mg, vial, NDC 12345-6789-01</li><li>no comma here</li></ul></div>
<div id="1_lblAvailable"><ul><li>Drug, Other Maker</li></ul></div>
<div id="1_lblUpdated"><p>Created March 4, 2024</p><p>Updated sometime</p></div></body></html>"""


def test_shortage_pages(spark):
    df = _responses(spark, [
        ("shortage_index", "https://s/current?page=1", 200, INDEX),
        ("shortage_detail", "https://s/current/detail.aspx?id=7", 200, DETAIL),
    ])
    shortage = pages.current_shortages(df).first()
    assert (shortage["id"], shortage["name"], shortage["detail_url"]) == (7, "Drug X", "https://s/current/detail.aspx?id=7")
    assert shortage["shortage_reasons"] == ["demand"] and shortage["resupply_dates"] is None
    assert shortage["created_date"] == dt.date(2024, 3, 4) and shortage["updated_date"] is None
    items = {(r["product"], r["manufacturer"], r["description"], r["ndc_11"], r["ndc_type"]) for r in pages.shortage_ndcs(df).collect()}
    assert items == {
        ("Drug (a b)", " Maker", " 5 mg, vial", "12345678901", "affected"),
        ("Drug", " Other Maker", "", None, "available"),
    }


def _history_body(ndcs_with_end):
    return json.dumps({"historicalNdcConcept": {"historicalNdcTime": [{"status": "direct", "rxcui": "1", "ndcTime": [
        {"ndc": [n], "startDate": "200001", "endDate": e} for n, e in ndcs_with_end]}]}})


def test_latest_assignment_drops_ambiguous_codes(spark):
    df = _responses(spark, [
        ("ndc_history", "https://t/rxcui/10/allhistoricalndcs.json", 200, _history_body([("A", "202001"), ("B", "202001")])),
        ("ndc_history", "https://t/rxcui/11/allhistoricalndcs.json", 200, _history_body([("A", "202312"), ("B", "202001")])),
        ("ndc_history", "https://t/rxcui/12/allhistoricalndcs.json", 200, _history_body([("A", "202312")])),
    ])
    latest = {r["ndc"]: r["rxcui"] for r in responses.latest_ndc_assignments(responses.ndc_history_flatten(df)).collect()}
    assert latest == {}  # A is tied at 202312; B is tied at 202001


def test_bridge_and_recall_text(spark):
    df = _responses(spark, [
        ("umls_mesh", "https://u/crosswalk/current/source/MSH/D000001?x", 200,
         json.dumps({"result": [{"rootSource": "SNOMEDCT_US", "ui": "55", "name": "n", "obsolete": False}]})),
        ("umls_snomed", "https://u/content/current/source/SNOMEDCT_US/55/relations", 200,
         json.dumps({"result": [{"additionalRelationLabel": "mapped_to", "relatedId": "https://u/source/ICD10/A01", "relatedIdName": "z"},
                                {"additionalRelationLabel": "mapped_to", "relatedId": "https://u/source/ICD10/A01", "relatedIdName": "y"},
                                {"additionalRelationLabel": "mapped_to", "relatedId": "https://u/source/ICD10CM/A02", "relatedIdName": "x"}]})),
        ("enforcement", "https://e/page1", 200, json.dumps({"results": [{
            "recall_number": "R-1", "product_description": "NDC 1234-5678-90, lot 12-34-5, UPC 312345678906",
            "openfda": {"package_ndc": ["1234-5678-90", "99"], "application_number": ["ANDA1"]}}]})),
    ])
    bridge = {(r["root_source"], r["ui"], r["name"]) for r in responses.bridge_crosswalk(responses.crosswalk_flatten(df), df).collect()}
    assert bridge == {("SNOMEDCT_US", "55", "n"), ("ICD10CM", "A01", "y")}
    from medlake.operators import safety

    recalls = responses.recall_reports(df)
    text = [(r["ndc11"], r["ndc9"]) for r in safety.recall_ndcs_from_text(recalls).collect()]
    assert text == [("01234567890", "012345678")]
    listed = {(r["ndc"], r["ndc11"], r["app_num"]) for r in safety.recall_ndcs_from_json(recalls).collect()}
    assert listed == {("1234-5678-90", "01234567890", "ANDA1"), ("99", None, "ANDA1")}


def test_label_version_stream_keeps_the_newest(spark):
    import os
    import tempfile

    from medlake.streaming.label_versions_stream import LabelVersionsStream

    def doc(doc_id, version, effective):
        return (f'<document xmlns="urn:hl7-org:v3"><id root="{doc_id}"/><setId root="s"/>'
                f'<versionNumber value="{version}"/><effectiveTime value="{effective}"/></document>')

    root = tempfile.mkdtemp(prefix="medlake-label-stream-test-")
    source = os.path.join(root, "source")
    batches = [
        [("s", "20240101_s.zip", "d10.xml", doc("d10", "10", "20240101"))],
        [("s", "20230101_s.zip", "d9.xml", doc("d9", "9", "20250101")), ("t", "20230101_t.zip", "t1.xml", doc("t1", "1", "2023"))],
        [("s", "20240101_s.zip", "d10.xml", doc("d10", "10", "20240101"))],  # a repeat arrives again
        [("s", "20240102_s.zip", "d10b.xml", doc("d10b", "10", "20240101"))],  # same version and date: greater id wins
    ]
    job = LabelVersionsStream(spark, source, os.path.join(root, "state"), buckets=2)
    for rows in batches:
        _labels_df(spark, rows).write.mode("append").parquet(source)
        job.run()
    got = {r["set_id"]: (r["document_id"], r["version_number"], r["effective_date"], r["zip_file"]) for r in job.published().collect()}
    assert got == {"s": ("d10b", 10, "20240101", "20240102_s.zip"), "t": ("t1", 1, "2023", "20230101_t.zip")}


def test_a_recall_with_an_impossible_date_is_left_out(spark):
    from medlake.operators.safety import recalled_price_changes

    codes = spark.createDataFrame([("R1", "1"), ("R2", "1")], "recall_number string, ndc11 string")
    recalls = spark.createDataFrame([("R1", "20241345"), ("R2", "20240110")], "recall_number string, recall_initiation_date string")
    prices = spark.createDataFrame(
        [("1", 2.0, dt.date(2024, 1, 1), dt.date(2024, 2, 1), True)],
        "ndc string, nadac_per_unit double, start_date date, end_date date, is_last_price boolean",
    )
    assert [r["recall_number"] for r in recalled_price_changes(codes, codes, recalls, prices).collect()] == ["R2"]


def test_parsed_labels_are_handed_on_before_a_large_batch_ends():
    padded = LABEL + " " * 100_000
    batch = pa.RecordBatch.from_pylist([{"zip_file": "a_b.zip", "xml_file": str(i), "xml_content": padded} for i in range(50)])
    parsed = list(label_xml.parse_batches([batch]))
    assert [name for part in parsed for name in part.column("xml_file").to_pylist()] == [str(i) for i in range(50)]
    assert len(parsed) > 1 and max(part.num_rows for part in parsed) <= 20
