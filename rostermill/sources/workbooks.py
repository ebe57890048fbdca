"""Workbook (``.xlsx``) scan: one named sheet of every workbook, decoded on the executors.

Spark has no spreadsheet reader, so the files are listed and loaded with the ``binaryFile`` source
and each task decodes its own workbooks with a small zip + XML reader (shared strings, inline
strings, skipped cells and rows, date-styled numbers). Rows leave as ``(folder, file_name,
line_no, cells)`` where ``line_no`` is the sheet row minus one; wholly empty rows are skipped and
trailing empty cells dropped. The driver never sees workbook contents.

Sheets are parsed row by row and leave in batches. A task holds the compressed bytes of its workbooks, at most
``spark.sql.files.maxPartitionBytes`` unless one alone is larger, but neither whole sheets nor their texts.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import tempfile
import zipfile
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from urllib.parse import unquote
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
R_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# Built-in number formats that display a date or time.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
SPREADSHEET_EPOCH = dt.datetime(1899, 12, 30)

# Sheet rows that a task passes on at once.
ROWS_AT_ONCE = 5000
OUTPUT_SCHEMA = "folder string, file_name string, line_no int, cells array<string>"


# With the namespace in the tag itself, the parser finds direct children without a path search.
ROW_CELL, VALUE, INLINE = (f"{{{NS['m']}}}{tag}" for tag in ("c", "v", "is"))


@lru_cache(maxsize=20_000)
def _letters_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _col_index(ref: str) -> int:
    return _letters_index(ref.rstrip("0123456789"))


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles that format numbers as dates."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(f.get("numFmtId")) for f in root.iter(f"{{{NS['m']}}}numFmt")
              if re.search(r"[dmy]", re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")), re.I)}
    xfs = root.find("m:cellXfs", NS)
    out = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.findall("m:xf", NS)):
            fid = int(xf.get("numFmtId", "0"))
            if fid in DATE_FORMAT_IDS or fid in custom:
                out.add(i)
    return out


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", NS)}
    for s in wb.iter(f"{{{NS['m']}}}sheet"):
        if s.get("name") == sheet:
            target = targets[s.get(R_ID)]
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def _elements(zf: zipfile.ZipFile, path: str, tag: str) -> Iterator[ET.Element]:
    """Each whole ``tag`` element of an XML part as soon as it is read; what was read before is let go."""
    with zf.open(path) as part:
        above = []
        for event, node in ET.iterparse(part, ("start", "end")):
            if event == "start":
                above.append(node)
                continue
            above.pop()
            if node.tag == f"{{{NS['m']}}}{tag}":
                yield node
                if above:
                    above[-1].remove(node)


class SharedStrings:
    """The texts that cells of a workbook refer to by number, kept in a temporary file, not in memory."""

    def __init__(self, zf: zipfile.ZipFile):
        self.file, self.ends = tempfile.TemporaryFile(), array("Q", [0])
        if "xl/sharedStrings.xml" in zf.namelist():
            for node in _elements(zf, "xl/sharedStrings.xml", "si"):
                self.ends.append(self.ends[-1] + self.file.write(_text(node).encode("utf-8", "surrogatepass")))
        self.text = lru_cache(maxsize=10_000)(self._read)

    def _read(self, number: int) -> str:
        self.file.seek(self.ends[number])
        return self.file.read(self.ends[number + 1] - self.ends[number]).decode("utf-8", "surrogatepass")


def read_sheet(content: bytes, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
    """``(line_no, cells)`` of every non-empty row of ``sheet``, one at a time; empty cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        path = _sheet_path(zf, sheet)
        if path is None:
            return
        shared, dates, line_no = SharedStrings(zf), _date_styles(zf), -1
        for row in _elements(zf, path, "row"):
            # A row without a number follows the one before it.
            line_no = int(row.get("r")) - 1 if row.get("r") else line_no + 1
            cells: dict[int, str] = {}
            for pos, c in enumerate(row.findall(ROW_CELL)):
                idx = _col_index(c.get("r")) if c.get("r") else pos
                kind = c.get("t", "n")
                v = c.find(VALUE)
                if kind == "inlineStr":
                    is_node = c.find(INLINE)
                    val = _text(is_node) if is_node is not None else None
                elif v is None:
                    val = None
                elif kind == "s":
                    val = shared.text(int(v.text))
                elif kind == "n" and c.get("s") is not None and int(c.get("s")) in dates:
                    val = (SPREADSHEET_EPOCH + dt.timedelta(days=float(v.text))).strftime("%Y-%m-%d %H:%M:%S")
                else:
                    val = v.text
                if val is not None and val != "":
                    cells[idx] = val
            if cells:
                yield line_no, [cells.get(i) for i in range(max(cells) + 1)]


def _place(path: str) -> tuple[str, str]:
    """Folder and file name of a workbook's path."""
    local = unquote(path.split(":", 1)[-1] if "://" not in path else path.split("://", 1)[1])
    return posixpath.basename(posixpath.dirname(local)), posixpath.basename(local)


def _decode(sheet: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = read_sheet(bytes(content), sheet)
                while part := list(islice(rows, ROWS_AT_ONCE)):
                    yield pd.DataFrame([(*_place(path), *row) for row in part], columns=["folder", "file_name", "line_no", "cells"])
    return run


def _workbooks(spark: SparkSession, root: str) -> DataFrame:
    # Ship this module's decoder by value so executors need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(root).select("path", "content"))


def scan_workbooks(spark: SparkSession, root: str, sheet: str = "S") -> DataFrame:
    """Lines of sheet ``sheet`` of every ``root/<folder>/<name>.xlsx``, decoded on the executors.

    A workbook without that sheet gives no lines; ``without_sheet`` lists it.
    """
    return _workbooks(spark, root).mapInPandas(_decode(sheet), OUTPUT_SCHEMA)


def without_sheet(spark: SparkSession, root: str, sheet: str = "S") -> DataFrame:
    """``folder, file_name, reason`` of the workbooks that have no such sheet, or can't be read, which would stop a scan."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                        reason = "missing_sheet" if _sheet_path(zf, sheet) is None else None
                except (zipfile.BadZipFile, KeyError, ET.ParseError):
                    reason = "unreadable"
                if reason:
                    out.append((*_place(path), reason))
            yield pd.DataFrame(out, columns=["folder", "file_name", "reason"])

    return _workbooks(spark, root).mapInPandas(check, "folder string, file_name string, reason string")
