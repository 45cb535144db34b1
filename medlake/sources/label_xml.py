"""Parse one product label document (HL7 label XML) into a nested record.

This module runs inside Python workers and only uses the standard library and
pyarrow, so it is shipped to executors by value.  ``parse_label`` reads one
document once and returns every part the label tables need: header, package
panels with their images, packaged codes, interaction text, organizations and
manufacturer statements.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pyarrow as pa

NS = "{urn:hl7-org:v3}"
PACKAGE_PANEL = "51945-4"
INTERACTIONS = "34073-7"
PACKAGE_CODE_SYSTEM = "2.16.840.1.113883.6.69"
REPACKER_CODE = "C64637"
DUNS_ROOT = "1.3.6.1.4.1.519.1"
#: Characters of XML whose records a task holds at once.
PARSED_AT_ONCE = 2_000_000

# Phrases that introduce a manufacturer statement, in order of preference.
MANUFACTURER_PHRASES = [
    "Manufactured by",
    "Manufactured By",
    "manufactured by",
    "Manufactured For",
    "Manufactured for",
    "MANUFACTURED For",
    "Distributor",
    "Manufactured in",
    "Made in",
]

MEDIA = pa.struct([("image_id", pa.string()), ("image", pa.string())])
PANEL = pa.struct([("id", pa.string()), ("text", pa.string()), ("media", pa.list_(MEDIA))])
ACTIVITY = pa.struct([("activity", pa.string()), ("items", pa.list_(pa.string()))])
ORGANIZATION = pa.struct(
    [
        ("dun", pa.string()),
        ("org_name", pa.string()),
        ("org_type", pa.string()),
        ("sources", pa.list_(pa.string())),
        ("activities", pa.list_(ACTIVITY)),
    ]
)
PARSED = pa.schema(
    [
        ("zip_file", pa.string()),
        ("xml_file", pa.string()),
        ("archive_set_id", pa.string()),
        ("document_id", pa.string()),
        ("set_id", pa.string()),
        ("version_number", pa.string()),
        ("effective_date", pa.string()),
        ("market_status", pa.string()),
        ("application_number", pa.string()),
        ("interaction_text", pa.string()),
        ("ndcs", pa.list_(pa.string())),
        ("organization_texts", pa.list_(pa.string())),
        ("panels", pa.list_(PANEL)),
        ("organizations", pa.list_(ORGANIZATION)),
        ("parse_error", pa.string()),
    ]
)


def _text(elem) -> str:
    return "".join(elem.itertext()) if elem is not None else ""


def _attr(elem, name: str) -> str:
    if elem is None:
        return ""
    return elem.get(name, "")


def _first_attr(elems, name: str) -> str:
    for e in elems:
        if name in e.attrib:
            return e.attrib[name]
    return ""


def _code(elem):
    return elem.find(f"{NS}code") if elem is not None else None


def _panel(section, media_by_id) -> dict:
    panel_id = ""
    for e in section.iter():
        if "root" in e.attrib:
            panel_id = e.attrib["root"]
            break
    inline = list(section.iter(f"{NS}observationMedia"))
    media = []
    if inline:
        sources = inline
    else:
        sources = []
        for ref in section.iter(f"{NS}renderMultiMedia"):
            sources.extend(media_by_id.get(ref.get("referencedObject"), []))
    for m in sources:
        reference = m.find(f"{NS}value/{NS}reference")
        media.append({"image_id": m.get("ID", ""), "image": _attr(reference, "value")})
    return {"id": panel_id, "text": _text(section), "media": media}


def _functioner(org, parent) -> dict:
    ids = org.findall(f"{NS}id")
    duns = next((i.get("extension") for i in ids if i.get("root") == DUNS_ROOT and "extension" in i.attrib), "")
    other = next((i.get("extension") for i in ids if i.get("root") != DUNS_ROOT and "extension" in i.attrib), "")
    dun = duns + ("/" if duns and other else "") + other
    performances = parent.findall(f"{NS}performance")
    activities, seen = [], set()
    for perf in performances:
        code = perf.find(f"{NS}actDefinition/{NS}code")
        if code is None:
            continue
        key = code.get("code")
        if key in seen:
            continue
        seen.add(key)
        items = []
        for other_perf in performances:
            act = other_perf.find(f"{NS}actDefinition")
            if act is None or _attr(act.find(f"{NS}code"), "code") != key:
                continue
            for kind in act.findall(f"{NS}product/{NS}manufacturedProduct/{NS}manufacturedMaterialKind/{NS}code"):
                if "code" in kind.attrib:
                    items.append(kind.attrib["code"])
        activities.append({"activity": code.get("displayName", ""), "items": items})
    return {
        "dun": dun,
        "org_name": _text(org.find(f"{NS}name")),
        "org_type": "Functioner",
        "sources": None,
        "activities": activities,
    }


def _organizations(root) -> list:
    equivalents = list(root.iter(f"{NS}asEquivalentEntity"))
    repacked = [e for e in equivalents if _attr(_code(e), "code") == REPACKER_CODE]
    out = []
    for rep in root.findall(f"{NS}author/{NS}assignedEntity/{NS}representedOrganization"):
        sources = None
        org_type = "Labeler"
        if repacked:
            org_type = "Repacker"
            sources = [
                c.get("code", "")
                for e in repacked
                for c in e.findall(f"{NS}definingMaterialKind/{NS}code")
            ]
        out.append(
            {
                "dun": _first_attr(rep.findall(f"{NS}id"), "extension"),
                "org_name": _text(rep.find(f"{NS}name")),
                "org_type": org_type,
                "sources": sources,
                "activities": None,
            }
        )
        for parent in rep.findall(f"{NS}assignedEntity/{NS}assignedOrganization/{NS}assignedEntity"):
            for org in parent.findall(f"{NS}assignedOrganization"):
                out.append(_functioner(org, parent))
    return out


def _organization_texts(root) -> list:
    texts = [(_text(t)) for t in root.iter(f"{NS}text")]
    for phrase in MANUFACTURER_PHRASES:
        hits = [t for t in texts if phrase in t]
        if hits:
            return hits
    return []


def parse_label(xml: str) -> dict:
    """All label fields of one document; raises on malformed XML."""
    root = ET.fromstring(xml)
    approvals = [a for s in root.iter(f"{NS}subjectOf") for a in s.findall(f"{NS}approval")]
    media_by_id = {}
    for m in root.iter(f"{NS}observationMedia"):
        media_by_id.setdefault(m.get("ID"), []).append(m)
    panels = [
        _panel(s, media_by_id)
        for s in root.iter(f"{NS}section")
        if any(c.get("code") == PACKAGE_PANEL for c in s.findall(f"{NS}code"))
    ]
    ndcs = [
        c.get("code")
        for p in root.iter(f"{NS}containerPackagedProduct")
        for c in p.findall(f"{NS}code")
        if c.get("codeSystem") == PACKAGE_CODE_SYSTEM and "code" in c.attrib
    ]
    interaction = "".join(
        _text(e) for e in root.iter() for c in e.findall(f"{NS}code") if c.get("code") == INTERACTIONS
    )
    return {
        "document_id": _attr(root.find(f"{NS}id"), "root"),
        "set_id": _attr(root.find(f"{NS}setId"), "root"),
        "version_number": _attr(root.find(f"{NS}versionNumber"), "value"),
        "effective_date": _attr(root.find(f"{NS}effectiveTime"), "value"),
        "market_status": _first_attr([c for a in approvals for c in a.findall(f"{NS}code")], "displayName"),
        "application_number": _first_attr([i for a in approvals for i in a.findall(f"{NS}id")], "extension"),
        "interaction_text": interaction,
        "ndcs": ndcs,
        "organization_texts": _organization_texts(root),
        "panels": panels,
        "organizations": _organizations(root),
        "parse_error": None,
    }


def archive_set_id(zip_file: str | None) -> str | None:
    """Set id named by a daily archive file: the second '_' field, without '.zip'."""
    if zip_file is None:
        return None
    parts = zip_file.split("_")
    if len(parts) < 2:
        return None
    name = parts[1]
    return name[: -len(".zip")] if name.endswith(".zip") else name


def parse_batches(batches):
    """mapInArrow body: label rows (zip_file, xml_file, xml_content) to parsed records.

    Records are handed on after every ``PARSED_AT_ONCE`` characters of XML, so memory
    does not grow with the number of documents in a batch.
    """
    for batch in batches:
        rows, parsed = [], 0
        for columns in zip(*(batch.column(name) for name in ("zip_file", "xml_file", "xml_content"))):
            zip_file, xml_file, xml = (value.as_py() for value in columns)
            base = {"zip_file": zip_file, "xml_file": xml_file, "archive_set_id": archive_set_id(zip_file)}
            try:
                record = parse_label(xml)
            except (ET.ParseError, TypeError) as exc:
                record = {name: None for name in PARSED.names}
                record["parse_error"] = f"{type(exc).__name__}: {exc}"
            record.update(base)
            rows.append(record)
            parsed += len(xml or "")
            if parsed >= PARSED_AT_ONCE:
                yield pa.RecordBatch.from_pylist(rows, schema=PARSED)
                rows, parsed = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=PARSED)
