"""Raw files to facts: archives, workbooks and extracts that the tests build, damaged ones included."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import zipfile

import pytest

from tidyfeeds.jobs import eurostat, landed

NOW = dt.datetime(2014, 5, 1)
MANIFEST = "entry_no int, source_code string, file_stem string, spec string, sheet_pattern string, target string"


def workbook(**sheets: list[list[str]]) -> bytes:
    """A minimal workbook of inline strings; '_' in a sheet's name stands for a space."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        names = "".join(f'<sheet name="{n.replace("_", " ")}" sheetId="{i}"/>' for i, n in enumerate(sheets, 1))
        book.writestr("xl/workbook.xml", f'<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheets>{names}</sheets></workbook>')
        for i, rows in enumerate(sheets.values(), 1):
            cells = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in row) + "</row>" for row in rows)
            book.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{cells}</sheetData></worksheet>')
    return out.getvalue()


def archive(**members: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        for name, content in members.items():
            file.writestr(name.replace("__", "/").replace("_DOT_", "."), content)
    return out.getvalue()


@pytest.fixture
def landing(spark, tmp_path):
    """A landing zone of the given files and manifest rows."""

    def write(files: dict[str, bytes], manifest: list[tuple] = ()) -> str:
        rows = [(path, NOW, len(content), bytearray(content)) for path, content in files.items()]
        spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary").write.parquet(f"{tmp_path}/landed_files.parquet")
        spark.createDataFrame(list(manifest), MANIFEST).write.parquet(f"{tmp_path}/feed_manifest.parquet")
        return str(tmp_path)

    return write


def test_raw_files_become_facts(spark, landing, tmp_path):
    line = b"domestic^2014^1^AAA^1.500\r\n"
    book = workbook(Notes=[["x"]], Sheet_A=[["", "Town, QQ", "AAA", "7 000"], ["", "City, RR", "BBB", "12"]], Sheet_B=[["", "Other, SS", "CCC", "1"]])
    root = landing({
        "2014/02/INDONESIA/2014/01/indonesia_1.txt": line,
        # Two members with one name count in full; other kinds of files don't.
        "2014/02/INDONESIA/2014/01/indonesia_2.zip": archive(a__indonesia_DOT_csv=line * 2, b__indonesia_DOT_csv=line, indonesia_DOT_html=line),
        "2014/02/ACI/2014/01/aci_world_1.xlsx": book,
        "2014/02/ACI/2014/01/aci_world_2.xlsx": workbook(Notes=[["", "Town, QQ", "DDD", "1"]]),
        "2014/02/ACI/2014/01/aci_world_3.xlsx": book[:-30],
        "2014/02/ACI/2014/01/aci_world_4.zip": b"no archive",
        "2014/02/ACI/2014/01/aci_world_5.csv": b"^Town, QQ^EEE^1",
    }, [
        (1, "INDONESIA", "indonesia", "indonesia", None, "airports"),
        (2, "ACI", "aci_world", "aci", r"(?i)\p{Lu}HEET", "world"),
        (3, "NONE", "x", "aci", None, "world"),
    ])
    facts = landed.ingest_landed_files(spark, root, f"{tmp_path}/out")
    assert sorted((r.entry_no, r.target, r.origin_airport_iata, r.tottot, r.line_no) for r in facts.collect()) == [
        *[(1, "airports", "AAA", 1500.0, 1)] * 3, (1, "airports", "AAA", 1500.0, 2),
        (2, "world", "AAA", 7000.0, 1), (2, "world", "BBB", 12.0, 2),
    ]
    table = lambda name: spark.read.parquet(f"{tmp_path}/out/{name}").collect()
    assert sorted(r.path[-6:] for r in table("_undecodable")) == ["3.xlsx", "_4.zip"]
    assert [(r.path[-6:], r.sheets) for r in table("_unmatched_sheets")] == [("2.xlsx", ["Notes"])]
    assert [r.entry_no for r in table("_missing_inputs")] == [3]


def test_a_sheet_pattern_for_one_month(spark, landing):
    book = workbook(Jan=[["", "Town, QQ", "AAA", "1"]], Feb=[["", "Town, QQ", "BBB", "2"]])
    root = landing({f"2014/03/ACI/2014/{m}/aci_world.xlsx": book for m in ("01", "02")}, [(1, "ACI", "aci_world", "aci", "Jan", "world")])
    patterns = spark.createDataFrame([(1, dt.date(2014, 2, 1), "^Feb")], "entry_no int, month date, sheet_pattern string")
    facts = landed.ingest_landed_files(spark, root, month_patterns=patterns)
    assert sorted((r.valid_from.month, r.origin_airport_iata) for r in facts.collect()) == [(1, "AAA"), (2, "BBB")]


def test_an_empty_landing_zone_gives_no_facts(spark, landing):
    assert landed.ingest_landed_files(spark, landing({})).count() == 0


def test_extracts_are_read_by_their_own_months(spark, landing, tmp_path):
    text = "unit,tra_meas,airp_pr\\time\t2015M02 \tnote\t2014M13\t2014M12\nPAS,PAS_CRD,QQ_XAAA_RR_XBBB\t12\t5\t5\t 3.5\nFLIGHT,CAF,QQ_XAAA\t:\n\nPAS,X,QQ_\t1 p\t\t\t7"
    root = landing({"landing/eurostat/a.tsv.gz": gzip.compress(text.encode()), "landing/eurostat/b.tsv.gz": b"damaged"})
    facts = eurostat.feed_eurostat_pairs(spark, root, f"{tmp_path}/out").orderBy("line_no", "valid_from").collect()
    assert [(r.line_no, str(r.valid_from), str(r.valid_to), r.tottot, r.metric, r.measure) for r in facts] == [
        (2, "2014-12-01", "2014-12-31", 3.5, "pax", "PAS_CRD"), (2, "2015-02-01", "2015-02-28", 12.0, "pax", "PAS_CRD"), (5, "2014-12-01", "2014-12-31", 7.0, "pax", "X"),
    ]
    assert (facts[0].origin_country_iata, facts[0].destination_airport_icao, facts[2].origin_airport_icao) == ("QQ", "XBBB", None)
    table = lambda name: spark.read.parquet(f"{tmp_path}/out/{name}").collect()
    assert [r.path for r in table("_undecodable")] == ["landing/eurostat/b.tsv.gz"]
    assert [(r.line_no, r.month, r.raw) for r in table("_bad_cells")] == [(5, "2015M02", "1 p")]
