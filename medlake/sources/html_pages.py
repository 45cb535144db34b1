"""Read saved HTML pages: class index pages, dose tables and shortage pages.

Runs inside Python workers with only the standard library and pyarrow, so it
is shipped to executors by value.  A page is parsed once into a small element
tree; the extractors walk that tree.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = dict(attrs)
        self.children = []
        self.parent = parent

    def iter(self, tag=None):
        for child in self.children:
            if isinstance(child, Node):
                if tag is None or child.tag == tag:
                    yield child
                yield from child.iter(tag)

    def strings(self):
        for child in self.children:
            if isinstance(child, Node):
                yield from child.strings()
            else:
                yield child

    def text(self) -> str:
        return "".join(self.strings())

    def by_id(self, element_id):
        for node in self.iter():
            if node.attrs.get("id") == element_id:
                return node
        return None

    def has_ancestor(self, tags, stop):
        node = self.parent
        while node is not None and node is not stop:
            if node.tag in tags:
                return True
            node = node.parent
        return False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, attrs, self.stack[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


# ---- classification index pages -------------------------------------------------

INDEX_LINE = pa.schema([("page_code", pa.string()), ("line", pa.string())])
DDD_ROW = pa.schema(
    [
        ("atc_code", pa.string()),
        ("atc_name", pa.string()),
        ("ddd", pa.string()),
        ("uom", pa.string()),
        ("adm_route", pa.string()),
        ("note", pa.string()),
    ]
)


def page_code(url: str) -> str:
    values = parse_qs(urlsplit(url).query).get("code")
    return values[0] if values else ""


def index_lines(url: str, html: str) -> list[dict]:
    """Lines of the paragraph that lists the classes of an index page; each text node starts a new one."""
    content = parse_html(html).by_id("content")
    paragraphs = [] if content is None else list(content.iter("p"))
    listing = paragraphs[1:2] or paragraphs
    return [{"page_code": page_code(url), "line": line} for p in listing for text in p.strings() for line in text.splitlines()]


DDD_HEADERS = {"atc code": "atc_code", "name": "atc_name", "ddd": "ddd", "u": "uom", "adm.r": "adm_route", "note": "note"}


def _dose_table(root: Node):
    content = root.by_id("content")
    if content is not None:
        for table in content.iter("table"):
            if table.has_ancestor({"ul", "ol", "li"}, content):
                return table
        for table in content.iter("table"):
            return table
    for table in root.iter("table"):
        return table
    return None


def ddd_rows(html: str) -> list[dict]:
    """Defined daily doses of the dose table of a class page."""
    table = _dose_table(parse_html(html))
    if table is None:
        return []
    rows = [[cell.text().strip() for cell in tr.iter() if cell.tag in ("td", "th")] for tr in table.iter("tr")]
    if not rows:
        return []
    header = [DDD_HEADERS.get(h.lower().strip(), h.lower().strip()) for h in rows[0]]
    if "atc_code" not in header:
        return []
    out, seen = [], set()
    last_code, last_name = "", ""
    for cells in rows[1:]:
        record = {name: (cells[i] if i < len(cells) else "") for i, name in enumerate(header)}
        code = record.get("atc_code", "") or last_code
        name = record.get("atc_name", "") or last_name
        last_code, last_name = code, name
        dose = {k: record.get(k, "") for k in ("ddd", "uom", "adm_route", "note")}
        if len(code) != 7 or not any(dose.values()):
            continue
        key = (code, dose["ddd"], dose["uom"], dose["adm_route"])
        if key in seen:
            continue
        seen.add(key)
        out.append({"atc_code": code, "atc_name": name, **dose})
    return out


def index_line_batches(batches):
    for batch in batches:
        cols = batch.to_pydict()
        rows = [r for url, body in zip(cols["url"], cols["body"]) for r in index_lines(url, body)]
        yield pa.RecordBatch.from_pylist(rows, schema=INDEX_LINE)


def ddd_batches(batches):
    for batch in batches:
        cols = batch.to_pydict()
        rows = [r for body in cols["body"] for r in ddd_rows(body)]
        yield pa.RecordBatch.from_pylist(rows, schema=DDD_ROW)


# ---- shortage pages ---------------------------------------------------------------

SHORTAGE_LINK = pa.schema([("index_url", pa.string()), ("name", pa.string()), ("link", pa.string())])

# Element ids of the text lists on a shortage detail page, with the column each fills.
SHORTAGE_LISTS = {
    "1_lblReason": "shortage_reasons",
    "1_lblResupply": "resupply_dates",
    "1_lblAlternatives": "alternatives_and_management",
    "1_lblImplications": "care_implications",
    "1_lblSafety": "safety_notices",
}
# Element ids of the product lists, with the product kind each holds.
SHORTAGE_PRODUCTS = {"1_lblProducts": "affected", "1_lblAvailable": "available"}

SHORTAGE_DETAIL = pa.schema(
    [("url", pa.string())]
    + [(name, pa.list_(pa.string())) for name in SHORTAGE_LISTS.values()]
    + [
        ("created_text", pa.string()),
        ("updated_text", pa.string()),
        ("products", pa.list_(pa.struct([("ndc_type", pa.string()), ("item", pa.string())]))),
    ]
)


def shortage_links(url: str, html: str) -> list[dict]:
    grid = parse_html(html).by_id("1_dsGridView")
    if grid is None:
        return []
    return [{"index_url": url, "name": a.text(), "link": a.attrs.get("href")} for a in grid.iter("a")]


def shortage_detail(url: str, html: str) -> dict:
    root = parse_html(html)
    record = {"url": url}
    for element_id, column in SHORTAGE_LISTS.items():
        node = root.by_id(element_id)
        record[column] = None if node is None else [li.text() for li in node.iter("li")]
    created = updated = None
    updated_block = root.by_id("1_lblUpdated")
    if updated_block is not None:
        for p in updated_block.iter("p"):
            text = p.text().strip()
            if text.startswith("Created") and created is None:
                created = text[len("Created"):].strip()
            elif text.startswith("Updated") and updated is None:
                updated = text[len("Updated"):].strip()
    record["created_text"] = created
    record["updated_text"] = updated
    products = []
    for element_id, kind in SHORTAGE_PRODUCTS.items():
        node = root.by_id(element_id)
        if node is not None:
            products.extend({"ndc_type": kind, "item": li.text()} for li in node.iter("li"))
    record["products"] = products
    return record


def shortage_link_batches(batches):
    for batch in batches:
        cols = batch.to_pydict()
        rows = [r for url, body in zip(cols["url"], cols["body"]) for r in shortage_links(url, body)]
        yield pa.RecordBatch.from_pylist(rows, schema=SHORTAGE_LINK)


def shortage_detail_batches(batches):
    for batch in batches:
        cols = batch.to_pydict()
        rows = [shortage_detail(url, body) for url, body in zip(cols["url"], cols["body"])]
        yield pa.RecordBatch.from_pylist(rows, schema=SHORTAGE_DETAIL)
