"""Folders of spreadsheet workbooks (.xlsx) read as one table.

Spark has no workbook source, so the files are loaded with the
``binaryFile`` source and each workbook is opened on an executor by
``mapInPandas``: the package is a zip of XML parts, read with the standard
library's ``zipfile`` and streamed with ``iterparse`` so a large sheet
never sits in memory as a tree. Only the first sheet of each workbook is
read; its first row is the header. Cells come out as text and are typed
with Spark casts afterwards, so the casting runs in the JVM.

Workbooks are independent, so a folder of many workbooks reads in
parallel, one task per file. A single workbook cannot be split; large
inputs scale out by being delivered as many workbooks.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"

#: Rows handed to Spark per Arrow batch.
BATCH_ROWS = 10_000


def _first_sheet(zf: zipfile.ZipFile) -> str | None:
    """Path inside the package of the workbook's first sheet."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    if sheet is None:
        return None
    rel_id = sheet.get(f"{_DOC_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    return None


_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def unescape_text(text: str) -> str:
    """Undo the workbook escape ``_xHHHH_`` for characters XML cannot hold
    (for example ``_x000D_`` for a carriage return)."""
    if "_x" not in text:
        return text
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _rich_text(el: ET.Element) -> str:
    """Text of a string item: plain ``<t>`` or runs ``<r><t>``, no phonetics."""
    parts = []
    for child in el:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            t = child.find(f"{_MAIN}t")
            if t is not None:
                parts.append(t.text or "")
    return unescape_text("".join(parts))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    strings = []
    for _, el in ET.iterparse(zf.open("xl/sharedStrings.xml"), events=("end",)):
        if el.tag == f"{_MAIN}si":
            strings.append(_rich_text(el))
            el.clear()
    return strings


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _cell(c: ET.Element, shared: list[str]) -> tuple[str | None, str]:
    """``(text, kind)`` of a cell; kind is n(umber), s(tring) or b(oolean)."""
    kind = c.get("t", "n")
    v = c.find(f"{_MAIN}v")
    if kind == "s":
        return (shared[int(v.text)] if v is not None else None), "s"
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return (_rich_text(node) if node is not None else None), "s"
    if kind == "str":
        return (unescape_text(v.text or "") if v is not None else None), "s"
    if kind == "b":
        return (None if v is None else ("true" if v.text == "1" else "false")), "b"
    if kind == "e":
        return None, "e"
    return (v.text if v is not None else None), "n"


def iter_sheet_rows(content: bytes):
    """Yield ``{column index: (text, kind)}`` per row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        sheet = _first_sheet(zf)
        if sheet is None:
            return
        shared = _shared_strings(zf)
        for _, el in ET.iterparse(zf.open(sheet), events=("end",)):
            if el.tag != f"{_MAIN}row":
                continue
            cells, pos = {}, 0
            for c in el.findall(f"{_MAIN}c"):
                ref = c.get("r")
                idx = _column_index(ref) if ref else pos
                pos = idx + 1
                text, kind = _cell(c, shared)
                if text is not None:
                    cells[idx] = (text, kind)
            yield cells
            el.clear()


def _header(cells: dict) -> dict[str, int]:
    return {text: idx for idx, (text, _) in cells.items()}


def _text_rows(columns: list[str]):
    """mapInPandas body: workbooks in, one text column per wanted column out."""
    def parse(batches):
        for files in batches:
            for content in files["content"]:
                rows = iter_sheet_rows(bytes(content))
                head = next(rows, None)
                if head is None:
                    continue
                where = _header(head)
                idx = [where.get(c) for c in columns]
                out = []
                for cells in rows:
                    out.append([None if i is None else cells.get(i, (None,))[0] for i in idx])
                    if len(out) >= BATCH_ROWS:
                        yield pd.DataFrame(out, columns=columns, dtype=object)
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=columns, dtype=object)
    return parse


def _kind_stats(batches):
    """mapInPandas body: per workbook and column, counts of each cell kind."""
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            rows = iter_sheet_rows(bytes(content))
            head = next(rows, None)
            if head is None:
                continue
            names = {idx: text for idx, (text, _) in head.items()}
            counts = {idx: {"n": 0, "int": 0, "s": 0, "b": 0} for idx in names}
            for cells in rows:
                for idx, (text, kind) in cells.items():
                    if idx not in counts:
                        continue
                    c = counts[idx]
                    if kind == "n":
                        c["n"] += 1
                        if text.lstrip("-").isdigit():
                            c["int"] += 1
                    elif kind == "b":
                        c["b"] += 1
                    else:
                        c["s"] += 1
            yield pd.DataFrame([
                {"path": path, "position": idx, "name": names[idx],
                 "numbers": c["n"], "integers": c["int"], "texts": c["s"], "booleans": c["b"]}
                for idx, c in counts.items()])


_STATS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("numbers", T.LongType()),
    T.StructField("integers", T.LongType()),
    T.StructField("texts", T.LongType()),
    T.StructField("booleans", T.LongType()),
])


def _workbook_files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true")
            .load(path))


def typed_cell(text: Column, data_type: T.DataType, name: str, strict: bool) -> Column:
    """Cast cell text to ``data_type``. Integral columns accept numbers
    written with a zero fraction (``3.0``). With ``strict`` a text that does
    not fit fails the job rather than becoming null."""
    if isinstance(data_type, T.StringType):
        return text.alias(name)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        as_double = text.try_cast("double")
        value = F.coalesce(text.try_cast(data_type),
                           F.when(as_double == F.floor(as_double), as_double.try_cast(data_type)))
    else:
        value = text.try_cast(data_type)
    if strict:
        value = F.when(text.isNotNull() & value.isNull(),
                       F.raise_error(F.concat(F.lit(f"value does not fit column {name}: "), text))
                       ).otherwise(value).cast(data_type)
    return value.alias(name)


def text_table(files: DataFrame, columns: list[str]) -> DataFrame:
    """First-sheet rows of the workbooks in ``files`` (a ``binaryFile``
    frame) as text columns named by the header."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return files.select("content").mapInPandas(_text_rows(columns), schema)


def typed_table(text: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    return text.select(*[typed_cell(F.col(f.name), f.dataType, f.name, strict)
                         for f in schema.fields])


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType,
                   strict: bool = True) -> DataFrame:
    """Every workbook under ``path``: first-sheet rows typed to ``schema``.

    Columns are matched to the header by name; a column missing from a
    workbook's header is null for that workbook's rows.
    """
    columns = [f.name for f in schema.fields]
    return typed_table(text_table(_workbook_files(spark, path), columns), schema, strict)


def infer_workbook_schema(spark: SparkSession, path: str) -> T.StructType:
    """Column names from the headers, types from the cells.

    A first pass emits, per workbook and column, how many cells are
    numbers, whole numbers, booleans and text; Spark sums those counts.
    A column of whole numbers is ``bigint``, other numbers ``double``,
    only booleans ``boolean``, anything else ``string``. Columns keep the
    order of their first appearance (workbooks taken in path order).
    """
    stats = (_workbook_files(spark, path).select("path", "content")
             .mapInPandas(_kind_stats, _STATS_SCHEMA))
    summary = (stats.groupBy("name")
               .agg(F.min(F.struct("path", "position")).alias("first"),
                    F.sum("numbers").alias("numbers"), F.sum("integers").alias("integers"),
                    F.sum("texts").alias("texts"), F.sum("booleans").alias("booleans"))
               .orderBy("first")
               .collect())
    fields = []
    for r in summary:
        if r["texts"] == 0 and r["booleans"] == 0 and r["numbers"] > 0:
            dtype = T.LongType() if r["integers"] == r["numbers"] else T.DoubleType()
        elif r["texts"] == 0 and r["numbers"] == 0 and r["booleans"] > 0:
            dtype = T.BooleanType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(r["name"], dtype))
    return T.StructType(fields)


def read_workbooks_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read workbooks without a schema: names from headers, types inferred."""
    return read_workbooks(spark, path, infer_workbook_schema(spark, path))
