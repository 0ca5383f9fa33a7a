"""Spreadsheet workbooks (.xlsx) as a table, read in parallel across files.

``binaryFile`` lists the workbooks and hands each task whole files; each file's
first sheet is parsed inside ``mapInPandas`` with the standard library (an
.xlsx file is zipped XML) and typed by the declared schema.  One workbook is
never split across tasks, and the file name becomes a column.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import sys
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.schemas import SHEET_ROWS
from ledgerlake.session import ship_by_value

# XML namespaces of the Office Open XML spreadsheet format.
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Day zero of the 1900 and 1904 date systems.
EPOCH_1900 = _dt.datetime(1899, 12, 30)
EPOCH_1904 = _dt.datetime(1904, 1, 1)


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(_q("t")))


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, bool]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find(_q("workbookPr"))
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rid = wb.find(_q("sheets")).find(_q("sheet")).get(f"{{{DOC_REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            return path, date1904
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(_q("si"))]


def _cell(c, strings: list[str]):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(_q("is"))
        return _text(node) if node is not None else None
    v = c.find(_q("v"))
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "d"):
        return v.text
    if kind == "b":
        return v.text == "1"
    if kind == "e":
        return None
    return float(v.text)


def _typed(value, dtype: T.DataType, epoch: _dt.datetime):
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return str(value)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(float(value))
    if isinstance(dtype, T.DoubleType):
        return float(value)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        if isinstance(value, str):
            return _dt.datetime.fromisoformat(value)
        minutes = round(float(value) * 1440)
        return epoch + _dt.timedelta(minutes=minutes)
    return value


def sheet_records(content: bytes, fields: list[T.StructField]) -> list[dict]:
    """Rows of the first sheet, header row first, typed by ``fields`` by name."""
    z = zipfile.ZipFile(io.BytesIO(content))
    path, date1904 = _first_sheet(z)
    epoch = EPOCH_1904 if date1904 else EPOCH_1900
    strings = _shared_strings(z)
    wanted = {f.name: f for f in fields}
    header: dict[int, str] | None = None
    records = []
    with z.open(path) as sheet:
        for _, row in ET.iterparse(sheet):
            if row.tag != _q("row"):
                continue
            cells = {}
            for i, c in enumerate(row.iter(_q("c"))):
                ref = c.get("r")
                cells[_column_index(ref) if ref else i] = _cell(c, strings)
            row.clear()
            if header is None:
                header = {i: str(v) for i, v in cells.items() if v is not None}
                continue
            rec = {name: None for name in wanted}
            for i, v in cells.items():
                name = header.get(i)
                if name in wanted:
                    rec[name] = _typed(v, wanted[name].dataType, epoch)
            records.append(rec)
    return records


def _parser(schema: T.StructType, file_column: str):
    fields = [f for f in schema.fields if f.name != file_column]

    def parse(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                recs = sheet_records(content, fields)
                out = pd.DataFrame.from_records(recs, columns=[f.name for f in fields])
                out[file_column] = posixpath.basename(path)
                for f in fields:
                    if isinstance(f.dataType, (T.LongType, T.IntegerType)):
                        out[f.name] = out[f.name].astype("Int64")
                    elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
                        out[f.name] = pd.to_datetime(out[f.name])
                    elif isinstance(f.dataType, T.DoubleType):
                        out[f.name] = out[f.name].astype("float64")
                yield out[[f.name for f in schema.fields]]
    return parse


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType = SHEET_ROWS,
                   file_column: str = "Workbook") -> DataFrame:
    """The first sheet of every .xlsx workbook in ``folder`` as one table."""
    ship_by_value(sys.modules[__name__])
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
             .load(folder).select("path", "content"))
    return files.mapInPandas(_parser(schema, file_column), schema)
