"""Two passes over raw landed files: what they hold, and the lines of what is wanted.

The first pass lists sheets and archive members, for which a file's directory
is enough.  Spark then chooses, and the second pass decodes only the chosen
sheets and members, a batch of lines at a time.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeeds.sources.workbooks import WorkbookError, sheet_list, shared_strings, sheet_rows

TEXT_EXTENSIONS = ("csv", "tsv", "txt")
UNIT_SEPARATOR = "\x1f"
BATCH_LINES = 8192
# What damaged archives and workbooks raise.
DAMAGE = (WorkbookError, zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, EOFError, OSError, ValueError, RuntimeError)
CONTENTS = "path string, member int, name string, sheets array<string>, error string"
LINES = "path string, sheet string, line_no long, text string, error string"


def _extension(name: str) -> str:
    base = name.rsplit("/", 1)[-1]
    return base.rsplit(".", 1)[-1] if "." in base else ""


def _sheets(content: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        return [name for name, _ in sheet_list(book)]


def _contents(path: str, content: bytes) -> Iterator[tuple]:
    """``member``, ``name``, ``sheets`` and ``error`` of every text and workbook in a file."""
    kind = _extension(path)
    if kind in TEXT_EXTENSIONS:
        yield None, path, None, None
    elif kind == "xlsx":
        yield None, path, _sheets(content), None
    elif kind == "zip":
        folder = path[: path.rfind("/") + 1]
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for number, info in enumerate(archive.infolist()):
                name = folder + info.filename.rsplit("/", 1)[-1]
                try:
                    if _extension(name) in TEXT_EXTENSIONS:
                        yield number, name, None, None
                    elif _extension(name) == "xlsx":
                        yield number, name, _sheets(archive.read(info)), None
                except DAMAGE as error:
                    yield number, name, None, f"{type(error).__name__}: {error}"


def list_contents(files: DataFrame) -> DataFrame:
    """One row for every text and workbook that ``files`` (``path``, ``content``) hold, by the rules of their extensions.

    ``name`` is the path under which it counts: a member of an archive lies in
    the archive's folder.  ``sheets`` are a workbook's sheets in order.  What
    can't be read gives a row with ``error``.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                try:
                    rows += [(path, *row) for row in _contents(path, content.as_py() or b"")]
                except DAMAGE as error:
                    rows.append((path, None, path, None, f"{type(error).__name__}: {error}"))
            names = ("path", "member", "name", "sheets", "error")
            kinds = (pa.string(), pa.int32(), pa.string(), pa.list_(pa.string()), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], list(names))

    known = F.lower(F.substring_index("path", ".", -1)).isin(*TEXT_EXTENSIONS, "xlsx", "zip")
    return files.where(known).select("path", "content").mapInArrow(listed, CONTENTS)


def _text_rows(file) -> Iterator[tuple[int, str]]:
    for number, line in enumerate(io.TextIOWrapper(file, "utf-8", "replace", newline="\n"), 1):
        yield number, line.removesuffix("\n").removesuffix("\r")


def _sheet_texts(content: bytes, sheet_no: int) -> Iterator[tuple[int, str]]:
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        for number, tokens in sheet_rows(book, sheet_list(book)[sheet_no][1], shared_strings(book)):
            yield number, UNIT_SEPARATOR.join(tokens)


def _wanted_rows(content: bytes, member: int | None, sheet_no: int | None) -> Iterator[tuple[int, str]]:
    if member is None:
        yield from _text_rows(io.BytesIO(content)) if sheet_no is None else _sheet_texts(content, sheet_no)
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        info = archive.infolist()[member]
        if sheet_no is None:
            with archive.open(info) as file:
                yield from _text_rows(file)
        else:
            yield from _sheet_texts(archive.read(info), sheet_no)


def read_contents(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines of the ``wanted`` texts and sheets of ``files``.

    ``wanted`` has a row for each: the file's ``path``, ``member`` of an
    archive and ``sheet_no`` and ``sheet`` of a workbook, else null, and
    ``read_as``, the path that its lines get.  One that turns out to be
    damaged gives a row with ``error`` after the lines before the damage.
    """
    chosen = wanted.groupBy("path").agg(F.collect_set(F.struct("member", "sheet_no", "sheet", "read_as")).alias("wanted"))

    def lines(part: dict, rows: list[tuple], error: str | None = None) -> pa.RecordBatch:
        same = [pa.repeat(pa.scalar(value, pa.string()), len(rows)) for value in (part["read_as"], part["sheet"], error)]
        numbers, texts = pa.array([n for n, _ in rows], pa.int64()), pa.array([t for _, t in rows], pa.string())
        return pa.RecordBatch.from_arrays([*same[:2], numbers, texts, same[2]], ["path", "sheet", "line_no", "text", "error"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, parts in zip(batch["content"], batch["wanted"].to_pylist(), strict=True):
                for part in parts:
                    rows = []
                    try:
                        for row in _wanted_rows(content.as_py() or b"", part["member"], part["sheet_no"]):
                            rows.append(row)
                            if len(rows) == BATCH_LINES:
                                yield lines(part, rows)
                                rows = []
                        yield lines(part, rows)
                    except DAMAGE as error:
                        yield lines(part, [(None, None)], f"{type(error).__name__}: {error}")

    return files.select("path", "content").join(chosen, "path").select("content", "wanted").mapInArrow(read, LINES)
