"""Workbooks made up for the tests, written part by part."""

from __future__ import annotations

import io
import os
import tracemalloc
import zipfile

from xml.etree import ElementPath

from rostermill.sources import workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: list[str], texts: list[str], sheet: str = "S") -> bytes:
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="{sheet}" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      f'<Relationship Id="a" Type="{REL}/worksheet" Target="/xl/s.xml"/></Relationships>',
        "xl/s.xml": f"<worksheet {MAIN}><sheetData>{''.join(rows)}</sheetData></worksheet>",
        "xl/styles.xml": f'<styleSheet {MAIN}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {MAIN}>{''.join(f'<si><r><t>{t}</t></r></si>' for t in texts)}</sst>"}
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return file.getvalue()


def test_cells_of_every_kind():
    rows = ['<row r="2"><c r="B2" t="s"><v>1</v></c><c r="D2" t="inlineStr"><is><t> x </t></is></c><c r="E2"/></row>',
            "<row><c><v>1.5</v></c><c s=\"1\"><v>45000</v></c></row>", '<row r="9"><c r="A9" t="s"><v>2</v></c></row>']
    found = list(workbooks.read_sheet(workbook(rows, ["a", "é &amp; 語", ""]), "S"))
    assert found == [(1, [None, "é & 語", None, " x "]), (2, ["1.5", "2023-03-15 00:00:00"])]
    assert list(workbooks.read_sheet(workbook(rows, []), "T")) == []


def test_memory_does_not_grow_with_the_sheet():
    def peak(n: int) -> int:
        content = workbook([f'<row r="{k + 1}"><c t="s"><v>{k}</v></c><c><v>{k}</v></c></row>' for k in range(n)], [f"text {k} " * 9 for k in range(n)])
        tracemalloc.start()
        count = sum(cells[0].startswith("text") for _, cells in workbooks.read_sheet(content, "S"))
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert count == n
        return top

    peak(10)
    assert peak(60_000) - peak(15_000) < 2_000_000


def test_cells_are_read_without_path_searches(monkeypatch):
    """Such a search for every cell takes most of the time of a scan."""
    searches, search = [], ElementPath.iterfind

    def counting(*args):
        searches.append(args[1])
        return search(*args)

    monkeypatch.setattr(ElementPath, "iterfind", counting)

    def searched(n: int) -> int:
        searches.clear()
        content = workbook([f'<row r="{k + 1}"><c r="AB{k + 1}"><v>{k}</v></c></row>' for k in range(n)], [])
        assert [cells[27] for _, cells in workbooks.read_sheet(content, "S")] == [str(k) for k in range(n)]
        return len(searches)

    assert searched(50) == searched(1)


def test_scan_lists_workbooks_without_the_sheet(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(workbooks, "ROWS_AT_ONCE", 2)
    os.makedirs(f"{scratch_dir}/A B")
    rows = [f'<row r="{k + 1}"><c><v>{k}</v></c></row>' for k in range(5)]
    for name, content in {"a+1": workbook(rows, []), "b": workbook(rows, [], "Other"), "c": b"no workbook"}.items():
        with open(f"{scratch_dir}/A B/{name}.xlsx", "wb") as f:
            f.write(content)
    assert sorted(map(tuple, workbooks.without_sheet(spark, scratch_dir).collect())) == [
        ("A B", "b.xlsx", "missing_sheet"), ("A B", "c.xlsx", "unreadable")]
    os.truncate(f"{scratch_dir}/A B/c.xlsx", 0)
    with open(f"{scratch_dir}/A B/c.xlsx", "wb") as f:
        f.write(workbook(rows[:1], []))
    out = workbooks.scan_workbooks(spark, scratch_dir).collect()
    assert sorted(map(str, map(tuple, out))) == sorted(str(("A B", n, k, [str(k)])) for n, m in (("a+1.xlsx", 5), ("c.xlsx", 1)) for k in range(m))
