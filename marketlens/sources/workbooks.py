"""Campaign workbooks: the first sheet of many ``.xlsx`` files as one table.

Spark has no spreadsheet reader, so files are read with the ``binaryFile``
source and decoded on the executors, in the scan's own tasks, with
``mapInArrow`` (the standard ``zipfile`` and ``xml.etree`` modules; an
``.xlsx`` file is a zip of XML parts). Each task decodes whole files, so the
work is parallel per file; a sheet is parsed incrementally and handed to
Spark in batches of lines, so a task's memory does not grow with the file (a
sheet holds at most 1,048,576 lines, which bounds the work of one file).
Every data line becomes one row holding the file name, the line number and a
``map<string,string>`` of header to cell text; the typed columns are then
projected from the map with ``try_cast``, so files whose headers differ or
come in another order still combine. Without a declared schema the headers are
normalised and a column whose every value is a number is read as numbers.

Dates stored as spreadsheet serial numbers in a date format are returned as
ISO dates; empty cells are absent from the map and so read as null.
"""

from __future__ import annotations

import datetime as dt
import html
import itertools
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from typing import IO, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import parsing
from marketlens.sources.catalog_csv import normalize_name
from marketlens.sources.staging import staged

# The decoding functions run in Python workers; ship this module's code with
# them so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number format ids that display a date or time.
DATE_FORMAT_IDS = frozenset(range(14, 23)) | frozenset(range(45, 48))
_EPOCH_1900, _EPOCH_1904 = dt.date(1899, 12, 30), dt.date(1904, 1, 1)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line", T.LongType()),
        T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
    ]
)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text(si) for si in root.findall("m:si", _NS)]


def _text(item: ET.Element) -> str:
    """The text of a string item and its runs; phonetic hints beside them are no part of it."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in item.findall(path, _NS))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find("m:numFmts", _NS)
    if fmts is not None:
        for f in fmts.findall("m:numFmt", _NS):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
            custom[int(f.get("numFmtId"))] = any(ch in code for ch in "dy")
    dates = set()
    xfs = root.find("m:cellXfs", _NS)
    if xfs is not None:
        for i, xf in enumerate(xfs.findall("m:xf", _NS)):
            fid = int(xf.get("numFmtId", "0"))
            if fid in DATE_FORMAT_IDS or custom.get(fid, False):
                dates.add(i)
    return dates


def _epoch(zf: zipfile.ZipFile) -> dt.date:
    """Day 0 of the workbook's date numbers."""
    settings = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    return _EPOCH_1904 if settings is not None and settings.get("date1904") in ("1", "true") else _EPOCH_1900


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


_CELL, _VALUE, _INLINE, _ROW, _SHEET_DATA = (
    f"{{{_NS['m']}}}{tag}" for tag in ("c", "v", "is", "row", "sheetData")
)


class Book(NamedTuple):
    """What the cells of a workbook refer to: its shared strings, date styles and day 0."""

    shared: list[str]
    dates: set[int]
    epoch: dt.date


def _shown(kind: str, style: str | None, text: str | None, book: Book) -> str | None:
    """What a cell holds as text, from its stored value."""
    if not text:
        return None
    if kind == "s":
        return book.shared[int(text)] or None
    if kind == "b":
        return "true" if text == "1" else "false"
    if kind == "n" and style and int(style) in book.dates:
        serial = float(text)
        day = book.epoch + dt.timedelta(days=int(serial))
        return day.isoformat() if serial == int(serial) else (
            dt.datetime.combine(day, dt.time()) + dt.timedelta(days=serial - int(serial))
        ).isoformat()
    return text


def _cell_text(c: ET.Element, book: Book) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(_INLINE)
        return _text(node) or None if node is not None else None
    return _shown(kind, c.get("s"), c.findtext(_VALUE), book)


# Data lines handed to Spark per Arrow batch while one file is decoded.
LINES_PER_BATCH = 10_000
# Bytes of a sheet parsed at a time.
SHEET_BYTES = 1 << 18


def _rows_read(stream: IO[bytes]) -> Iterator[ET.Element]:
    """The row elements of a sheet, in order.

    The tree is built a piece of the file at a time. Its finished rows are taken out before the next
    piece, so memory does not grow with the number of lines.
    """
    builder = ET.TreeBuilder()
    top = builder.start("sheet", {})  # what is parsed becomes its child, within reach before the end
    parser, sheet_data = ET.XMLParser(target=builder), None
    while True:
        piece = stream.read(SHEET_BYTES)
        if piece:
            parser.feed(piece)
        else:
            parser.close()
        if sheet_data is None:
            sheet_data = top.find(f"*/{_SHEET_DATA}")
        if sheet_data is not None:
            # The last row may go on in the next piece.
            done = len(sheet_data) - 1 if piece else len(sheet_data)
            if done > 0:
                rows = sheet_data[:done]
                del sheet_data[:done]
                yield from (row for row in rows if row.tag == _ROW)
        if not piece:
            return


def _lines_of_tree(stream: IO[bytes], book: Book) -> Iterator[dict[int, str]]:
    """The lines of any sheet, by an XML parser."""
    for row in _rows_read(stream):
        cells: dict[int, str] = {}
        for pos, c in enumerate(row.findall(_CELL)):
            ref, text = c.get("r"), _cell_text(c, book)
            if text is not None:
                cells[_column_index(ref) if ref else pos] = text
        yield cells


# A sheet's row up to its end tag, as nearly all programs write it: cells with a value or a plain text.
_CHARACTERS = r"([^<&\r]*(?:&(?:amp|lt|gt|quot|apos);[^<&\r]*)*)"
_PLAIN_PART = re.compile(
    r'<row(?: [^<>]*[^<>/])?>|<c r="([A-Z]+)[0-9]+"(?: s="([0-9]+)")?(?: t="([A-Za-z]+)")?(?:/>|>(?:<v>'
    + _CHARACTERS + r'</v>|<is><t(?: xml:space="preserve")?>' + _CHARACTERS + r"</t></is>)?</c>)"
)
_PLAIN_START = re.compile(
    rb"\s*(?:<\?xml [^<>]*?(?i:encoding=.utf-8.)[^<>]*\?>\s*)?<worksheet [^<>]*(?<=\s)xmlns=\"" + re.escape(_NS["m"]).encode()
    + rb"\"[^<>]*>(?:(?!<sheetData|<!).)*<sheetData>", re.DOTALL,
)


def _plain_lines(stream: IO[bytes], book: Book) -> Iterator[dict[int, str] | None]:
    """The lines of a sheet in its usual spelling, in a third of an XML parser's time; ends with None at anything else."""
    places: dict[str, int] = {}
    rest = stream.read(SHEET_BYTES)
    start = _PLAIN_START.match(rest)
    if not start:
        yield None
        return
    rest = rest[start.end():]
    while True:
        cut = rest.rfind(b"</row>") + 6
        if cut > 5:
            for row in rest[:cut - 6].decode().split("</row>"):
                # The text between the parts, then the groups of a part, and so on.
                parts = _PLAIN_PART.split(row)
                if any(parts[::6]) or not row.startswith("<row"):
                    yield None
                    return
                cells: dict[int, str] = {}
                for letters, style, kind, value, words in zip(parts[7::6], parts[8::6], parts[9::6], parts[10::6], parts[11::6]):
                    text = words if kind == "inlineStr" else value
                    if text and "&" in text:
                        text = html.unescape(text)
                    if style or kind and kind != "inlineStr":
                        text = _shown(kind or "n", style, text, book)
                    if text:
                        place = places.get(letters)
                        if place is None:
                            place = places[letters] = _column_index(letters)
                        cells[place] = text
                yield cells
            rest = rest[cut:]
        if rest.startswith(b"</sheetData>"):
            return
        piece = stream.read(SHEET_BYTES)
        if not piece:
            yield None
            return
        rest += piece


def _sheet_lines(zf: zipfile.ZipFile, book: Book) -> Iterator[dict[int, str]]:
    """Every line of the first sheet as column index -> non-empty cell text, in sheet order."""
    path, read = _first_sheet_path(zf), 0
    with zf.open(path) as stream:
        for cells in _plain_lines(stream, book):
            if cells is None:
                break
            yield cells
            read += 1
        else:
            return
    with zf.open(path) as stream:
        yield from itertools.islice(_lines_of_tree(stream, book), read, None)


def iter_first_sheet(content: bytes | pa.Buffer) -> tuple[list[str], Iterator[dict[str, str]]]:
    """Header names and a lazy iterator of data lines (header -> non-empty cell text).

    The first line with a value is the header; empty lines are skipped. A repeated header gets a
    number from its second column on (``clicks``, ``clicks.1``), and columns without a header are
    named by their place (``column_3``), so every value is kept.
    """
    zf = zipfile.ZipFile(pa.BufferReader(content))
    lines = _sheet_lines(zf, Book(_shared_strings(zf), _date_styles(zf), _epoch(zf)))
    header_cells = next(filter(None, lines), None)
    if not header_cells:
        zf.close()
        return [], iter(())
    width = max(header_cells) + 1
    header: list[str] = []
    for i in range(width):
        name = unique = header_cells.get(i, f"column_{i + 1}")
        count = 0
        while unique in header:
            count += 1
            unique = f"{name}.{count}"
        header.append(unique)

    def data() -> Iterator[dict[str, str]]:
        with zf:
            for cells in lines:
                if cells:
                    yield {header[i] if i < width else f"column_{i + 1}": v for i, v in cells.items()}

    return header, data()


def decode_first_sheet(content: bytes) -> tuple[list[str], list[dict[str, str]]]:
    """Header names and all data lines (header -> non-empty cell text) of the first sheet."""
    header, rows = iter_first_sheet(content)
    return header, list(rows)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The header of each file as line 1, with the place of each name, and its data lines from 2 on."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            header, rows = iter_first_sheet(content.as_buffer())
            rows = itertools.chain([{name: str(i) for i, name in enumerate(header)}], rows)
            name = path.rstrip("/").rsplit("/", 1)[-1]
            line = 1
            while chunk := list(itertools.islice(rows, LINES_PER_BATCH)):
                ends = itertools.accumulate(map(len, chunk), initial=0)
                cells = pa.MapArray.from_arrays(
                    pa.array(ends, pa.int32()),
                    pa.array(itertools.chain.from_iterable(chunk), pa.string()),
                    pa.array(itertools.chain.from_iterable(map(dict.values, chunk)), pa.string()),
                )
                lines = pa.array(range(line, line + len(chunk)), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(chunk), pa.string()), lines, cells], RAW_SCHEMA.names)
                line += len(chunk)


def _read_lines(spark: SparkSession, path: str, glob: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    )
    # Decode on the scan's own partitions: the binary-file source never splits
    # a file and spreads files over at least as many partitions as there are
    # cores, so decoding runs in parallel with no shuffle of file contents (a
    # shuffle would also let adaptive execution merge small partitions into
    # a single decoding task).
    return files.select("path", "content").mapInArrow(_decode_batches, RAW_SCHEMA)


def read_workbook_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Every data line of every workbook's first sheet: source_file, line, cells."""
    return _read_lines(spark, path, glob).where(F.col("line") > 1)


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """Workbook rows typed by ``schema`` (header name -> type), tagged with ``source_file``.

    Cells that do not read as their column's type are null.
    """
    cells = read_workbook_cells(spark, path, glob)
    cols = [F.col("source_file")]
    for field in schema.fields:
        if field.name == "source_file":
            continue
        cols.append(typed_cell(F.col("cells")[field.name], field.dataType).alias(field.name))
    return cells.select(*cols)


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def typed_cell(text: Column, data_type: T.DataType) -> Column:
    """Cell text as ``data_type``, null when it does not read as one.

    Spreadsheets store every number as a double, so an integer column also
    accepts integral numbers written with a fraction or exponent ('16816.0').
    """
    if not isinstance(data_type, _INTEGRAL):
        return text.try_cast(data_type)
    number = text.try_cast("double")
    integral = F.when(number == F.floor(number), number.try_cast(data_type))
    return F.coalesce(text.try_cast(data_type), integral)


def read_any_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Workbook rows of unknown layout, tagged with ``source_file``; files are decoded once and kept as a table.

    Columns are named by their normalised headers and come in the order of their first place in any
    file. Headers that normalise alike are one column. A column is of doubles if every value in it reads
    as a number, else text.
    """
    lines = staged(_read_lines(spark, path, glob), "workbook_lines")
    cells = lines.select("line", F.explode("cells").alias("header", "value"))
    is_number = parsing.to_number("value").isNotNull()
    headers = cells.groupBy("header").agg(
        F.min(F.when(F.col("line") == 1, F.col("value").cast("int"))).alias("place"),
        F.coalesce(F.bool_and(F.when(F.col("line") > 1, is_number)), F.lit(False)).alias("numeric"),
        F.count_if(F.col("line") > 1).alias("values"),
    ).collect()  # one row per distinct header
    columns: dict[str, list] = {}
    for row in sorted(headers, key=lambda r: (r["place"] is None, r["place"], r["header"])):
        columns.setdefault(normalize_name(row["header"]), []).append(row)
    typed = []
    for name, rows in columns.items():
        text = F.coalesce(*[F.col("cells")[r["header"]] for r in rows])
        numeric = all(r["numeric"] or not r["values"] for r in rows) and any(r["values"] for r in rows)
        # Every value of a numeric column is known to be a number, so none is checked again.
        typed.append((F.trim(text).try_cast("double") if numeric else text).alias(name))
    return lines.where(F.col("line") > 1).select("source_file", *typed)
