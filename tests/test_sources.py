"""File decoders on small workbooks and archives built in the test.

All workbook contents, names and figures here are made up for the test.
"""

from __future__ import annotations

import gzip
import io
import zipfile

import pyarrow as pa
import pytest
from tidyfeeds.sources import workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_xlsx(sheets: dict[str, str], shared: list[str]) -> bytes:
    """A minimal workbook: ``sheets`` maps a sheet name to its <sheetData> XML."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        entries = "".join(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>'
                          for i, name in enumerate(sheets, start=1))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
                       for i in range(1, len(sheets) + 1))
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
        for i, data in enumerate(sheets.values(), start=1):
            zf.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>')
    return buf.getvalue()


SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
    '<row r="3"><c r="A3" t="inlineStr"><is><t>São Paulo</t></is></c><c r="B3"><v>2013</v></c>'
    '<c r="C3"><v>0.25</v></c></row>'
)


def test_decode_workbook_cells():
    content = make_xlsx({"Notes": "", "Passengers": SHEET}, ["Airport", "Total"])
    rows = list(workbooks.decode_workbook(content, "Pass"))
    assert rows == [
        ("Passengers", 2, 1, ["Airport", "", "Total"]),   # a missing cell between two is ''
        ("Passengers", 2, 3, ["São Paulo", "2013", "0.25"]),  # whole numbers print without '.0'
    ]


def test_decode_workbook_without_matching_sheet_lists_sheets():
    content = make_xlsx({"A": "", "B": ""}, [])
    with pytest.raises(workbooks.NoMatchingSheet) as err:
        list(workbooks.decode_workbook(content, "zzz"))
    assert err.value.sheets == ["A", "B"]


def _batch(path: str, content: bytes):
    return pa.RecordBatch.from_pydict({"path": [path], "content": [content]})
