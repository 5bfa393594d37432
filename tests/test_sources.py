from __future__ import annotations

import tracemalloc
import zipfile
from pathlib import Path

import pytest

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType
from sparkrecon.sources.ledger import ledger_quarantine
from sparkrecon.sources.workbooks import decode_workbook, read_workbooks, workbook_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(path: Path, sheets: dict[str, str], shared: list[str]) -> None:
    book = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets))
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{book}</sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


def _cell(ref: str, value: str, kind: str | None = None) -> str:
    if kind == "inlineStr":
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    t = f' t="{kind}"' if kind else ""
    return f'<c r="{ref}"{t}><v>{value}</v></c>'


def test_read_workbooks(spark, tmp_path: Path):
    header = "<row r=\"1\">" + _cell("A1", "0", "s") + _cell("B1", "1", "s") + _cell("C1", "2", "s") + "</row>"
    data = (
        header
        + "<row r=\"2\">" + _cell("A2", "1046") + _cell("B2", "3", "s") + _cell("C2", "166.22") + "</row>"
        + "<row r=\"3\">" + _cell("A3", "1089") + _cell("C3", "12") + "</row>"
        + "<row r=\"4\">" + _cell("A4", "oops", "inlineStr") + _cell("B4", "Euro", "inlineStr") + "</row>"
    )
    _xlsx(tmp_path / "a.xlsx", {"Other": header, "Data": data}, ["company_code", "currency_desc", "real_amount", "USD"])
    _xlsx(tmp_path / "b.xlsx", {"Data": header + "<row r=\"2\">" + _cell("A2", "7") + "</row>"}, ["company_code", "currency_desc", "real_amount"])
    schema = StructType([StructField("company_code", IntegerType()), StructField("currency_desc", StringType()), StructField("real_amount", DoubleType())])
    rows = read_workbooks(spark, str(tmp_path), schema, sheet="Data").collect()
    got = sorted((r.company_code, r.currency_desc, r.real_amount, Path(r.source_file).name) for r in rows if r.company_code)
    assert got == [(7, None, None, "b.xlsx"), (1046, "USD", 166.22, "a.xlsx"), (1089, None, 12.0, "a.xlsx")]
    assert sum(1 for r in rows if r.company_code is None) == 1
    first = decode_workbook((tmp_path / "a.xlsx").read_bytes())
    assert first == [["company_code", "currency_desc", "real_amount"]]


def test_large_workbooks_are_read_row_by_row(tmp_path: Path):
    row = "<row>" + "".join(_cell(f"{c}2", "1234.5") for c in "ABCDEFG") + "</row>"
    _xlsx(tmp_path / "a.xlsx", {"Data": row * 20_000}, [])
    content = (tmp_path / "a.xlsx").read_bytes()
    tracemalloc.start()
    count = sum(1 for _ in workbook_rows(content))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 20_000 and peak < 5_000_000


def test_ledger_quarantine(spark):
    # Made-up ledger text with junk values for the test.
    rows = spark.createDataFrame(
        [(1, "JameMali", 1, "1404/01/02", "x", "12", "n/a"), (2, "JameMali", 1, "14040102", "x", "", None)],
        "row_no long, table_info string, company_code int, main_date string, currency_desc string, net_amount string, real_amount string",
    )
    got = sorted((r.row_no, r.field, r.raw_text) for r in ledger_quarantine(rows).collect())
    assert got == [(1, "main_date", "1404/01/02"), (1, "real_amount", "n/a")]


def test_ledger_text_file_to_typed_rows(spark, tmp_path: Path):
    from sparkrecon.sources.ledger import parse_ledger, read_ledger_export

    # Made-up ledger export lines, with the byte-order mark a spreadsheet writes.
    text = (
        "﻿row_no,table_info,company_code,main_date,currency_desc,net_amount,real_amount\n"
        '1,JameMali,1027,14041110,USD,"1,234.50",۱۲.۵\n'
        "2,JameMali ,1027, 14041111.0,Euro,n/a,\n"
    )
    path = tmp_path / "ledger.txt"
    path.write_text(text, encoding="utf-8")
    rows = sorted(parse_ledger(read_ledger_export(spark, str(path))).collect())
    assert [(r.row_no, r.table_info, r.date_key, r.year_month, r.net_amount, r.real_amount) for r in rows] == [
        (1, "JameMali", 14041110, 140411, 1234.5, 12.5),
        (2, "JameMali ", 14041111, 140411, None, None),
    ]


def test_a_folder_of_export_files_becomes_one_table(spark, tmp_path: Path):
    """Made-up files: columns in different orders, a byte-order mark, quotes and line breaks in values."""
    from sparkrecon import jobs

    files = tmp_path / "files"
    (files / "old").mkdir(parents=True)
    (files / "a.csv").write_text(
        '﻿"row_no",table_info,company_code,main_date,currency_desc,net_amount,real_amount\n'
        '1,JameMali,7,14040102," a ""b"", c\nd ","1,234.5",2\n2,"",,,,n/a,\n', encoding="utf-8")
    (files / "old" / "b.txt").write_text(
        "real_amount,row_no,net_amount,main_date,company_code,currency_desc,table_info\n9,3,8,14040103.0,5,USD,JameMali \n", encoding="utf-8")
    names = ["row_no", "company_code", "main_date", "flag_in_out", "currency_desc", "amount_net", "real_amount"]
    cells = lambda n, values: f'<row r="{n}">' + "".join(_cell(f"{'ABCDEFG'[i]}{n}", v, k) for i, (v, k) in enumerate(values)) + "</row>"
    row = [("4", None), ("7", None), ("14040104", None), ("2", None), (" Euro", "inlineStr"), ("1.00005", None), ("3", None)]
    _xlsx(files / "c.xlsx", {"Export": cells(1, [(n, "inlineStr") for n in names]) + cells(2, row)}, [])
    rows = jobs.load_export_files(spark, str(files), out=str(tmp_path / "out")).collect()
    got = {r.row_no: (r.source, r.table_info, r.company_code, r.date_key, r.sale_type, r.currency_desc, r.net_amount, r.real_amount) for r in rows}
    assert len(rows) == 4 and {k: tuple(float(v) if i > 5 and v is not None else v for i, v in enumerate(r)) for k, r in got.items()} == {
        1: ("ledger", "JameMali", 7, 14040102, None, ' a "b", c\nd ', 1234.5, 2.0),
        2: ("ledger", None, None, None, None, None, None, None),
        3: ("ledger", "JameMali ", 5, 14040103, None, "USD", 8.0, 9.0),
        4: ("sheet", None, 7, 14040104, 2, " Euro", 1.0001, 3.0),
    }
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert [(r.row_no, r.field, r.raw_text) for r in rejected] == [(2, "net_amount", "n/a")]
