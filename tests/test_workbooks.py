"""The workbook reader on small workbooks built here, with the odd cells real files carry."""

import datetime as dt
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources import workbooks

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _xlsx(sheet_rows: str, shared: list[str]) -> bytes:
    """A one-sheet workbook: rows are given as sheetData XML; style 1 is a date format (id 14)."""
    parts = {
        "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "_rels/.rels": f'<?xml version="1.0"?><Relationships xmlns="{_PKG}">'
        f'<Relationship Id="rId1" Type="{_REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<?xml version="1.0"?><workbook xmlns="{_MAIN}" xmlns:r="{_REL}">'
        '<sheets><sheet name="Data" sheetId="1" r:id="rId1"/><sheet name="Other" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<?xml version="1.0"?><Relationships xmlns="{_PKG}">'
        f'<Relationship Id="rId1" Type="{_REL}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_REL}/worksheet" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<?xml version="1.0"?><styleSheet xmlns="{_MAIN}"><cellXfs count="2">'
        '<xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<?xml version="1.0"?><sst xmlns="{_MAIN}">'
        + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
        "xl/worksheets/sheet1.xml": f'<?xml version="1.0"?><worksheet xmlns="{_MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>',
        # A second sheet the reader must ignore.
        "xl/worksheets/sheet2.xml": f'<?xml version="1.0"?><worksheet xmlns="{_MAIN}"><sheetData>'
        '<row r="1"><c r="A1" t="inlineStr"><is><t>ignored</t></is></c></row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


def _inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


# Made-up campaign lines: a shared-string name, an inline name with a comma,
# a serial date (45306 is 2024-01-15), a whole number saved as 16816.0, an
# empty cell and a cell skipped entirely.
HEADER = ('<row r="1"><c r="A1" t="s"><v>0</v></c>' + _inline("B1", "report_date")
          + _inline("C1", "clicks") + _inline("D1", "spend") + "</row>")
LINES = (
    '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" s="1"><v>45306</v></c><c r="C2"><v>16816.0</v></c>'
    '<c r="D2"><v>12.5</v></c></row>'
    '<row r="3">' + _inline("A3", "brand, video") + '<c r="B3" s="1"><v>45307</v></c><c r="D3"><v>0</v></c></row>'
    '<row r="4">' + _inline("A4", "") + '<c r="C4"><v>3</v></c></row>'
)
SCHEMA = T.StructType([
    T.StructField("campaign", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("spend", T.DoubleType()),
])


def test_reads_first_sheets_of_many_files(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    names = [f"acct{i}_2024-01.xlsx" for i in range(16)]
    for name in names:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(_xlsx(HEADER + LINES, ["campaign", "search_q1"]))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    df = workbooks.read_workbooks(spark, folder, SCHEMA)
    rows = df.collect()
    assert len(rows) == 3 * len(names)
    per_file = {}
    for r in rows:
        per_file.setdefault(r.source_file, []).append((r.campaign, r.report_date, r.clicks, r.spend))
    assert sorted(per_file) == sorted(names)
    want = sorted([
        ("search_q1", dt.date(2024, 1, 15), 16816, 12.5),
        ("brand, video", dt.date(2024, 1, 16), None, 0.0),
        (None, None, 3, None),
    ], key=repr)
    assert all(sorted(v, key=repr) == want for v in per_file.values())
    # Decoding is spread over several tasks, each decoding whole files.
    cells = workbooks.read_workbook_cells(spark, folder)
    tasks = cells.select(F.spark_partition_id().alias("p"), "source_file").distinct().collect()
    assert len({t.p for t in tasks}) > 1
    assert len({t.source_file for t in tasks}) == len(tasks)


def test_long_sheet_is_decoded_in_batches_with_its_line_numbers(spark):
    # Made-up lines: more than one batch of them, with empty lines in between.
    n = workbooks.LINES_PER_BATCH + 2_345
    body = "".join(
        f'<row r="{i}"><c r="C{i}"><v>{i}</v></c></row>' + (f'<row r="{i}x"/>' if i % 1000 == 0 else "")
        for i in range(2, n + 2)
    )
    content = _xlsx(HEADER + body, ["campaign"])
    header, lines = workbooks.decode_first_sheet(content)
    assert header == ["campaign", "report_date", "clicks", "spend"]
    assert [line["clicks"] for line in lines] == [str(i) for i in range(2, n + 2)]
    folder = tempfile.mkdtemp(prefix="workbooks-long-")
    with open(os.path.join(folder, "long.xlsx"), "wb") as fh:
        fh.write(content)
    got = workbooks.read_workbook_cells(spark, folder).select("line", F.col("cells")["clicks"].alias("c")).collect()
    assert len(got) == n
    assert all(r.line == int(r.c) for r in got)


def test_every_value_is_kept_whatever_the_headers():
    # Made-up sheet: blank first line, a repeated header, a column without one and a cell beyond the last.
    sheet = (
        '<row r="1"></row><row r="2">' + _inline("A2", "clicks") + _inline("B2", "clicks") + _inline("D2", "spend") + "</row>"
        '<row r="3"><c r="A3"><v>1</v></c><c r="B3"><v>2</v></c><c r="C3"><v>3</v></c><c r="D3"><v>4</v></c><c r="E3"><v>5</v></c></row>'
    )
    header, rows = workbooks.decode_first_sheet(_xlsx(sheet, []))
    assert header == ["clicks", "clicks.1", "column_3", "spend"]
    assert rows == [{"clicks": "1", "clicks.1": "2", "column_3": "3", "spend": "4", "column_5": "5"}]


def test_dates_count_from_the_workbooks_own_day():
    sheet = '<row r="1">' + _inline("A1", "day") + '</row><row r="2"><c r="A2" s="1"><v>43844</v></c></row>'
    book, old = io.BytesIO(), zipfile.ZipFile(io.BytesIO(_xlsx(sheet, [])))
    with zipfile.ZipFile(book, "w") as changed:
        for name in old.namelist():
            changed.writestr(name, old.read(name).replace(b"<sheets>", b'<workbookPr date1904="1"/><sheets>'))
    assert workbooks.decode_first_sheet(book.getvalue())[1] == [{"day": "2024-01-15"}]


def test_phonetic_hints_are_no_text(spark):
    # Made-up place name with its reading, as a shared string of two runs and as an inline string.
    shared = ["campaign", 'TO</t></r><r><t>KYO</t></r><rPh sb="0" eb="5"><t>toukyou']
    content = _xlsx('<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2" t="s"><v>1</v></c></row>'
                    '<row r="3"><c r="A3" t="inlineStr"><is><t>OSAKA</t><rPh sb="0" eb="5"><t>oosaka</t></rPh></is></c></row>', shared)
    content = _rezipped(content, "xl/sharedStrings.xml", lambda xml: xml.replace("<si><t>TO", "<si><r><t>TO").replace("toukyou</t></si>", "toukyou</t></rPh></si>"))
    _, rows = workbooks.decode_first_sheet(content)
    assert rows == [{"campaign": "TOKYO"}, {"campaign": "OSAKA"}]


def _rezipped(content, part, change):
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(buf, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            new.writestr(name, change(text) if name == part else text)
    return buf.getvalue()


def test_workbooks_of_unknown_layout(spark):
    # Two made-up workbooks whose headings differ in case, space and order; a code column with one word stays text.
    folder = tempfile.mkdtemp()
    cell = lambda ref, v: f'<c r="{ref}"><v>{v}</v></c>'
    first = '<row r="1">' + _inline("A1", " Spend Usd ") + _inline("B1", "Campaign") + _inline("C1", "Code") + "</row>"
    second = '<row r="1">' + _inline("A1", "campaign") + _inline("B1", "spend usd") + _inline("C1", "Empty") + "</row>"
    for name, sheet in {
        "a.xlsx": first + '<row r="2">' + cell("A2", 1.5) + _inline("B2", " x ") + cell("C2", 7) + "</row>",
        "b.xlsx": second + '<row r="2">' + _inline("A2", "y") + cell("B2", 2) + "</row>" + '<row r="3">' + _inline("A3", "z") + "</row>",
        "c.xlsx": first + '<row r="2">' + _inline("C2", "none") + "</row>",
    }.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(_xlsx(sheet, []))
    table = workbooks.read_any_workbooks(spark, folder)
    assert dict(table.dtypes) == {"source_file": "string", "spend_usd": "double", "campaign": "string", "code": "string", "empty": "string"}
    assert sorted(map(tuple, table.select("source_file", "spend_usd", "campaign", "code", "empty").collect()), key=str) == [
        ("a.xlsx", 1.5, " x ", "7", None), ("b.xlsx", 2.0, "y", None, None), ("b.xlsx", None, "z", None, None), ("c.xlsx", None, None, "none", None),
    ]


def test_numbers_of_unknown_layout_are_checked_once(spark):
    # A made-up sheet with numbers written as text, in several spellings, and a column that only begins with numbers.
    folder = tempfile.mkdtemp()
    spellings = [" 1.5 ", "2e3", "+.5", "-7", "0012"]
    sheet = '<row r="1">' + _inline("A1", "Spend") + _inline("B1", "Code") + "</row>" + "".join(
        f'<row r="{i}">' + _inline(f"A{i}", text) + _inline(f"B{i}", text if i < 6 else "NaN") + "</row>" for i, text in enumerate(spellings, 2)
    )
    with open(f"{folder}/a.xlsx", "wb") as f:
        f.write(_xlsx(sheet, []))
    table = workbooks.read_any_workbooks(spark, folder)
    assert {tuple(r) for r in table.select("spend", "code").collect()} == {
        (1.5, " 1.5 "), (2000.0, "2e3"), (0.5, "+.5"), (-7.0, "-7"), (12.0, "NaN"),
    }
    assert "RLIKE" not in table._jdf.queryExecution().optimizedPlan().toString()


def test_usual_sheets_are_read_without_an_xml_parser(monkeypatch):
    """Both ways of reading give the same lines, also when a sheet turns unusual after some rows."""
    head = '<row r="1" spans="1:3"><c r="A1" t="inlineStr"><is><t>a &amp; b</t></is></c><c r="B1" t="s"><v>0</v></c><c r="C1"/></row>'
    rows = head + '<row r="2"><c r="A2"><v>1.5</v></c><c r="B2" s="1"><v>45292</v></c><c r="AA2" t="b"><v>1</v></c></row><row r="3"></row>'
    want = (["a & b", "day"], [{"a & b": "1.5", "day": "2024-01-01", "column_27": "true"}])
    unusual = _xlsx(rows + '<!-- made up --><row r="4"><c r="A4"><v>2</v></c></row>', ["day"])
    assert workbooks.decode_first_sheet(unusual) == (want[0], [*want[1], {"a & b": "2"}])
    usual = _xlsx(rows, ["day"])
    monkeypatch.setattr(workbooks, "_rows_read", None)
    assert workbooks.decode_first_sheet(_declared(usual)) == want


def _declared(book: bytes) -> bytes:
    """The workbook with its sheet declared as UTF-8, as spreadsheet programs write it."""
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(buf, "w") as new:
        for part in old.namelist():
            new.writestr(part, old.read(part).replace(b'<?xml version="1.0"?><worksheet', b'<?xml version="1.0" encoding="UTF-8"?><worksheet'))
    return buf.getvalue()


def test_campaign_report_reads_cells_once(spark, monkeypatch):
    from marketlens.plans import campaign

    folder = tempfile.mkdtemp()
    with open(f"{folder}/made_up.xlsx", "wb") as f:
        f.write(_xlsx('<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2"><v>7</v></c></row>', ["Clicks"]))
    monkeypatch.setattr(campaign, "report_on_campaigns", lambda rows, report_time: rows)
    rows = campaign.campaign_report_from_workbooks(spark, folder)
    assert [tuple(r) for r in rows.collect()] == [("made_up.xlsx", 7.0)]
    assert "cells" not in rows._jdf.queryExecution().executedPlan().toString()
