"""Workbook (.xlsx) exports read as a Spark job over a folder of files.

No spreadsheet reader ships with Spark, so each file is decoded on an executor
with the standard library: an .xlsx file is a zip of XML parts (the workbook's
sheet list, its relationships, the shared string table and one part per
sheet). Files are listed and loaded with Spark's ``binaryFile`` source and
decoded by ``mapInPandas``, some rows at a time, so that large workbooks need
little memory; parallelism is one file per task slot, and every cell stays text
until Spark casts it to the requested schema.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Rows of a workbook that are held at once.
ROWS_AT_ONCE = 10_000
_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_part(z: zipfile.ZipFile, sheet: str | None) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    if not sheets:
        raise ValueError("workbook has no sheets")
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise ValueError(f"no sheet named {sheet!r}")
    rel_id = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rel_id)
    target = target.lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def _elements(part, name: str) -> Iterator[ET.Element]:
    """The elements of a name in an XML part, one at a time; what was read is dropped."""
    parents = []
    for event, node in ET.iterparse(part, ("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == f"{{{_NS['m']}}}{name}":
            yield node
            parents[-1].remove(node)


def workbook_rows(content: bytes, sheet: str | None = None) -> Iterator[list[str | None]]:
    """Rows of one sheet, one at a time, as lists of cell text (header row first); missing cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        with z.open(_sheet_part(z, sheet)) as part:
            for row in _elements(part, "row"):
                yield _cells(row, shared)


def _cells(row: ET.Element, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for pos, c in enumerate(row.findall("m:c", _NS)):
        ref = _REF.match(c.get("r", ""))
        idx = _column_index(ref.group(1)) if ref else pos
        kind = c.get("t")
        v = c.find("m:v", _NS)
        if kind == "s":
            value = shared[int(v.text)] if v is not None else None
        elif kind == "inlineStr":
            node = c.find("m:is", _NS)
            value = _text(node) if node is not None else None
        elif kind == "b":
            value = None if v is None else ("true" if v.text == "1" else "false")
        else:
            value = v.text if v is not None else None
        cells[idx] = value
    width = max(cells) + 1 if cells else 0
    return [cells.get(i) for i in range(width)]


def decode_workbook(content: bytes, sheet: str | None = None) -> list[list[str | None]]:
    """All rows of one sheet, as :func:`workbook_rows` gives them."""
    return list(workbook_rows(content, sheet))


def read_workbooks(spark: SparkSession, path: str, schema: StructType, sheet: str | None = None) -> DataFrame:
    """All .xlsx files under ``path``: the first (or the named) sheet, header row by name, cast to ``schema``.

    A value that does not fit its column's type becomes NULL. ``source_file``
    tells which file a row came from.
    """
    names = [f.name for f in schema.fields]
    text_schema = StructType([StructField(n, StringType()) for n in names] + [StructField("source_file", StringType())])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = workbook_rows(content, sheet)
                header = [str(h).strip() if h is not None else "" for h in next(rows, [])]
                where = {h: i for i, h in enumerate(header)}
                while some := list(islice(rows, ROWS_AT_ONCE)):
                    out = {n: [r[where[n]] if n in where and where[n] < len(r) else None for r in some] for n in names}
                    out["source_file"] = [file_path] * len(some)
                    yield pd.DataFrame(out, columns=names + ["source_file"])

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    text = files.mapInPandas(decode, text_schema)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], "source_file")
