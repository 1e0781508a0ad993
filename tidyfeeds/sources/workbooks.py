"""Decoding ``.xlsx`` workbooks held as bytes in a binary column.

A workbook is a zip archive of XML parts.  The decoder reads the sheet list
(in workbook order), the shared strings and each wanted sheet's rows with
the standard library only, so it runs on any executor.  It is called from
``mapInArrow``: Spark hands each task a batch of (path, content) rows and the
task emits one row per sheet row; nothing passes through the driver.

Cell texts: shared and inline strings give their text, booleans TRUE or
FALSE, numbers print whole values without '.0' and others as the shortest
decimal that reads back to the same double.  A row's tokens run from column
A to its last non-empty cell; missing cells in between are ''.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROW_SCHEMA = pa.schema([
    ("path", pa.string()),
    ("sheet", pa.string()),
    ("sheet_no", pa.int32()),
    ("row_no", pa.int64()),
    ("tokens", pa.list_(pa.string())),
    ("sheets", pa.list_(pa.string())),
    ("error", pa.string()),
])


class WorkbookError(ValueError):
    """The bytes are not a readable workbook."""


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C12'."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


def format_number(text: str) -> str:
    """Whole numbers without a fraction, others as the shortest decimal."""
    try:
        value = float(text)
    except ValueError:
        return text
    if value != value or value in (float("inf"), float("-inf")):
        return text
    if value.is_integer():
        return str(int(value))
    return repr(value)


def _text_of(node) -> str:
    """Concatenated text of all <t> elements below a string item."""
    return "".join(t.text or "" for t in node.iter(f"{_NS_MAIN}t"))


def sheet_list(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(name, part path) of every sheet in workbook order."""
    try:
        workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    except KeyError as exc:
        raise WorkbookError("no xl/workbook.xml part") from exc
    targets = {}
    try:
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_NS_PKG_REL}Relationship"):
            target = rel.get("Target", "")
            target = target.lstrip("/")
            if not target.startswith("xl/"):
                target = "xl/" + target
            targets[rel.get("Id")] = target
    except KeyError:
        pass
    sheets = []
    for i, sheet in enumerate(workbook.iter(f"{_NS_MAIN}sheet"), start=1):
        rid = sheet.get(f"{_NS_REL}id")
        part = targets.get(rid, f"xl/worksheets/sheet{i}.xml")
        sheets.append((sheet.get("name", ""), part))
    return sheets


def shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return [_text_of(si) for si in root.iter(f"{_NS_MAIN}si")]


def _cell_text(cell, shared: list[str]) -> str:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_NS_MAIN}is")
        return _text_of(node) if node is not None else ""
    v = cell.find(f"{_NS_MAIN}v")
    raw = v.text if v is not None and v.text is not None else ""
    if kind == "s":
        try:
            return shared[int(raw)]
        except (ValueError, IndexError):
            return ""
    if kind == "b":
        return "TRUE" if raw.strip() == "1" else ("FALSE" if raw != "" else "")
    if kind in ("str", "e"):
        return raw
    return format_number(raw) if raw != "" else ""


def sheet_rows(zf: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, list[str]]]:
    """(row number, tokens) of every row element of one sheet part."""
    with zf.open(part) as handle:
        next_row = 1
        for _, elem in ET.iterparse(handle, events=("end",)):
            if elem.tag != f"{_NS_MAIN}row":
                continue
            row_no = int(elem.get("r") or next_row)
            next_row = row_no + 1
            cells: dict[int, str] = {}
            next_col = 0
            for cell in elem.iter(f"{_NS_MAIN}c"):
                ref = cell.get("r")
                col = _column_index(ref) if ref else next_col
                next_col = col + 1
                cells[col] = _cell_text(cell, shared)
            filled = [c for c, t in cells.items() if t != ""]
            width = max(filled) + 1 if filled else 0
            yield row_no, [cells.get(c, "") for c in range(width)]
            elem.clear()


def decode_workbook(content: bytes, pattern: str | None = None):
    """Yield ``(sheet, sheet_no, row_no, tokens)`` for the wanted sheets.

    With ``pattern`` only the first sheet whose name matches it (searched
    anywhere) is read; when none matches, ``WorkbookError`` lists the sheets.
    Returns the list of sheet names as the generator's value.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError) as exc:
        raise WorkbookError(f"not a workbook: {exc}") from exc
    with zf:
        sheets = sheet_list(zf)
        chosen = list(enumerate(sheets, start=1))
        if pattern is not None:
            regex = re.compile(pattern)
            chosen = [(n, s) for n, s in chosen if regex.search(s[0])][:1]
            if not chosen:
                raise NoMatchingSheet([name for name, _ in sheets])
        shared = shared_strings(zf)
        for sheet_no, (name, part) in chosen:
            for row_no, tokens in sheet_rows(zf, part, shared):
                yield name, sheet_no, row_no, tokens


class NoMatchingSheet(WorkbookError):
    def __init__(self, sheets: list[str]):
        super().__init__("no sheet matches; sheets: " + ", ".join(sheets))
        self.sheets = sheets


def decode_batches(batches, pattern: str | None = None):
    """``mapInArrow`` body: (path, content) batches to sheet-row batches.

    A workbook that fails to decode gives one row with ``error`` set (and,
    for an unmatched pattern, ``sheets`` listing its sheet names).
    """
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        out = {name: [] for name in ROW_SCHEMA.names}

        def emit(path, sheet, sheet_no, row_no, tokens, sheets, error):
            out["path"].append(path)
            out["sheet"].append(sheet)
            out["sheet_no"].append(sheet_no)
            out["row_no"].append(row_no)
            out["tokens"].append(tokens)
            out["sheets"].append(sheets)
            out["error"].append(error)

        for path, content in zip(paths, contents):
            rows = []
            try:
                for sheet, sheet_no, row_no, tokens in decode_workbook(content or b"", pattern):
                    rows.append((sheet, sheet_no, row_no, tokens))
            except NoMatchingSheet as exc:
                emit(path, None, None, None, None, exc.sheets, str(exc))
                continue
            except (WorkbookError, zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, IndexError, EOFError, OSError, ValueError, RuntimeError) as exc:
                emit(path, None, None, None, None, None, f"{type(exc).__name__}: {exc}")
                continue
            for sheet, sheet_no, row_no, tokens in rows:
                emit(path, sheet, sheet_no, row_no, tokens, None, None)
            if len(out["path"]) >= 4096:
                yield pa.RecordBatch.from_pydict(out, schema=ROW_SCHEMA)
                out = {name: [] for name in ROW_SCHEMA.names}
        if out["path"]:
            yield pa.RecordBatch.from_pydict(out, schema=ROW_SCHEMA)
