"""Files and tables that conversions must survive: damaged, mis-encoded, unmatched."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pyarrow as pa

from tidyfeeds.jobs import cells

LINES = "path string, sheet string, line_no long, text string, delivered_at timestamp"
MANIFEST = "entry_no int, source_code string, file_stem string, spec string, sheet_pattern string, target string"


def _damaged_zip(name: str, method: int | None = None) -> bytes:
    """A zip archive, deliberately corrupted for the test: its data, or its compression method."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(name, "some text " * 500)
    data = bytearray(out.getvalue())
    if method is None:
        data[30 + len(name) : 40 + len(name)] = b"\xff" * 10
    else:
        central = data.index(b"PK\x01\x02")
        data[8:10] = data[central + 10 : central + 12] = method.to_bytes(2, "little")
    return bytes(data)


def _decode(body, content: bytes) -> list[dict]:
    batch = pa.RecordBatch.from_pydict({"path": ["a"], "content": [content]})
    return [row for out in body(iter([batch])) for row in out.to_pylist()]


def test_dates_keep_header_lines_as_null(spark, tmp_path):
    path = "2014/10/REF/2014/airlines_ref.csv"
    texts = ["2char_code^3char_code^valid_from^valid_to", "AA^AAA^2013-31-12^July 01, 2014"]
    rows = [(path, None, n, text, datetime(2014, 11, 1)) for n, text in enumerate(texts, 1)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/report_lines.parquet")
    found = {(r["line_no"], r["field"]): str(r["date"]) for r in cells.normalize_dates(spark, str(tmp_path)).collect()}
    assert found == {(1, 2): "None", (1, 3): "None", (2, 2): "2013-12-31", (2, 3): "2014-07-01"}
