"""Expand zip archives, including archives nested inside them (worker side).

Shipped to executors by value; uses only the standard library and pyarrow.
"""

from __future__ import annotations

import fnmatch
import io
import re
import zipfile

import pyarrow as pa

MEMBERS = pa.schema(
    [
        ("archive", pa.string()),
        ("container", pa.string()),
        ("member", pa.string()),
        ("content", pa.string()),
    ]
)


def decoded(data: bytes) -> str:
    """Text in the encoding that an XML declaration names, else UTF-8; bytes that do not fit stay visible as escapes."""
    declared = re.match(rb"""(?:\xef\xbb\xbf)?<\?xml[^>]*?encoding=["']([\w.-]+)["']""", data)
    if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return data.decode("utf-16")
    return data.decode(declared.group(1).decode() if declared else "utf-8-sig", errors="backslashreplace")


def members(data: bytes, pattern: str, container: str = ""):
    """Yield (innermost archive name, member path, text) for members matching ``pattern``."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        for info in archive.infolist():
            if info.is_dir():
                continue
            name = info.filename
            if name.lower().endswith(".zip"):
                yield from members(archive.read(info), pattern, name.rsplit("/", 1)[-1])
            elif fnmatch.fnmatch(name.rsplit("/", 1)[-1], pattern):
                yield container, name, decoded(archive.read(info))


def member_batches(pattern: str):
    def run(batches):
        for batch in batches:
            cols = batch.to_pydict()
            rows = []
            for path, content in zip(cols["path"], cols["content"]):
                for container, member, text in members(content, pattern):
                    rows.append({"archive": path, "container": container, "member": member, "content": text})
            yield pa.RecordBatch.from_pylist(rows, schema=MEMBERS)

    return run
