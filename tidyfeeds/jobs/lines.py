"""Jobs over whole report lines: reading, numbering, filtering, provenance.

These work on every publisher's files (or on the files the job names) and
return lines, not facts.  Deliveries are reduced to current lines first:
the latest delivery of each path, each repeated line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeeds.functions.dates import month_bounds, quarter_bounds, year_bounds
from tidyfeeds.functions.text import trim_java, trim_nullable
from tidyfeeds.jobs.common import current
from tidyfeeds.operators.lines import drop_blank_lines as drop_blank
from tidyfeeds.operators.lines import drop_lines_containing as drop_containing
from tidyfeeds.operators.lines import keep_lines_containing as keep_containing
from tidyfeeds.operators.ordered import head_per_file as head_op
from tidyfeeds.operators.ordered import number_lines as number_op
from tidyfeeds.operators.ordered import stop_at_marker as stop_op
from tidyfeeds.plans.feeds import BTRE_DOMESTIC
from tidyfeeds.session import scratch_path
from tidyfeeds.sources.landing import block_of, report_lines, with_path_fields

# Days after the end of the capture month from which a delivery counts as late.
LATE_AFTER_DAYS = 60


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every current line of every report, blank lines included, text as read."""
    df = current(spark, root, tokens=False)
    return df.select("path", "delivered_at", "line_no", "text")


def number_lines(spark: SparkSession, root: str) -> DataFrame:
    """Dense 1-based position of each current line in its file."""
    df = current(spark, root, tokens=False)
    return number_op(df, output="seq").select("path", "line_no", "seq")


def head_per_file(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` current lines of every file."""
    df = current(spark, root, tokens=False)
    return head_op(df, n).select("path", "line_no", "text")


def drop_blank_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines that hold something besides whitespace and cell separators."""
    return drop_blank(current(spark, root, tokens=False)).select("path", "line_no", "text")


def drop_lines_containing(spark: SparkSession, root: str, words=("CODE", "COUNTRY"),
                          source: str = "ACI") -> DataFrame:
    """Lines of one publisher without any of the header words."""
    df = current(spark, root, source=source, tokens=False)
    return drop_containing(df, words).select("path", "line_no", "text")


def keep_lines_containing(spark: SparkSession, root: str, words=("airport",),
                          source: str = "ACSA") -> DataFrame:
    """Lines of one publisher that contain one of the data words."""
    df = current(spark, root, source=source, tokens=False)
    return keep_containing(df, words).select("path", "line_no", "text")


def stop_at_marker(spark: SparkSession, root: str) -> DataFrame:
    """Domestic city-pair lines before the network total (after noise removal)."""
    df = current(spark, root, stem=BTRE_DOMESTIC.stem, tokens=False)
    df = drop_blank(drop_containing(df, BTRE_DOMESTIC.skip_words))
    return stop_op(df, BTRE_DOMESTIC.stop_words).select("path", "line_no", "text")


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """The fields of every current line, split on its file's separator."""
    return current(spark, root).select("path", "line_no", "tokens")


def trim_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every field of every line trimmed of Java whitespace (two variants).

    ``pos`` is the 0-based field position, the same index the feeds use.
    """
    df = current(spark, root)
    exploded = df.select("path", "line_no", F.posexplode("tokens").alias("pos", "token"))
    return exploded.select(
        "path", "line_no", F.col("pos").cast("int").alias("pos"),
        trim_java("token").alias("trimmed"), trim_nullable("token").alias("trimmed_nullable"),
    )


def _distinct_paths(spark: SparkSession, root: str) -> DataFrame:
    return report_lines(spark, root).select("path").distinct()


def path_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Provenance of every distinct landed path (capture month, source, period)."""
    return with_path_fields(_distinct_paths(spark, root)).select(
        "path", "matched", "fullname", "capture_date", "source", "folder", "valid_from", "valid_to")


def stamp_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Every current line of a path with a known layout, with its provenance."""
    df = current(spark, root, path_info=True, matched_only=True, tokens=False)
    return df.select("path", "line_no", "fullname", "capture_date", "valid_from", "valid_to")


def period_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last day of every distinct validity period named by a path."""
    periods = (with_path_fields(_distinct_paths(spark, root))
               .filter("matched")
               .select(F.col("valid_year").alias("year"), F.col("period_unit").alias("unit"),
                       F.col("period_n").alias("n"))
               .distinct())
    y, n = F.col("year"), F.col("n")
    m_first, m_last = month_bounds(y, n)
    q_first, q_last = quarter_bounds(y, n)
    y_first, y_last = year_bounds(y)
    unit = F.col("unit")
    first = F.when(unit == "month", m_first).when(unit == "quarter", q_first).otherwise(y_first)
    last = F.when(unit == "month", m_last).when(unit == "quarter", q_last).otherwise(y_last)
    return periods.select("year", "unit", "n", first.alias("first_day"), last.alias("last_day"))


def latest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per path: the latest delivery, how many deliveries, lines in the latest."""
    lines = report_lines(spark, root)
    per_delivery = (lines.groupBy("path", "delivered_at")
                    .agg(F.count_distinct("line_no").alias("lines")))
    return (per_delivery.groupBy("path")
            .agg(F.max("delivered_at").alias("latest"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.max_by("lines", "delivered_at").alias("lines"))
            .select("path", "latest", "deliveries", "lines"))


def late_deliveries(spark: SparkSession, root: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Deliveries that landed ``days`` or more after the end of their capture month."""
    deliveries = report_lines(spark, root).select("path", "delivered_at").distinct()
    df = with_path_fields(deliveries).filter("matched")
    late = F.datediff(F.to_date("delivered_at"), F.last_day("capture_date"))
    return (df.select("path", "delivered_at", "capture_date", late.cast("int").alias("days_late"))
            .filter(F.col("days_late") >= days))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines listed more than once in one delivery, with their number of copies."""
    return (lines.groupBy("path", "delivered_at", "line_no")
            .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def repeated_line_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write repeated report rows to a quarantine table and return that table.

    ``target`` defaults to a fresh folder under the session's checkpoint
    folder.
    """
    target = target or scratch_path(spark, "quarantine")
    repeated_lines(report_lines(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the jobs above, over views named after the
# landing tables.  The tests run it beside the Spark job on small tables and
# compare the rows.

# The current lines of every path: its latest delivery, each line once.
CURRENT_LINES_CTE = """
latest AS (SELECT path, max(delivered_at) AS delivered_at FROM report_lines GROUP BY path),
cur AS (SELECT DISTINCT r.path, r.sheet, r.line_no, r.text, r.delivered_at
        FROM report_lines r JOIN latest l ON r.path = l.path AND r.delivered_at = l.delivered_at)
"""

# Java whitespace (Character.isWhitespace) as an RE2 class; U+00A0 is not in it.
JAVA_WHITESPACE_CLASS = (r"[\t\n\x0B\f\r\x1C-\x20\x{1680}\x{2000}-\x{2006}"
                         r"\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]")

SOURCE_SEGMENT_SQL = r"regexp_extract(path, '^[0-9]{4}/[0-9]{2}/([^/]+)/', 1)"

# The five path layouts in the order they are tried, each anchored at the end
# of the path: (unit, regex with the groups capture year, capture month, source,
# [folder,] validity year, [month or quarter,] file).
PATH_LAYOUTS_SQL = (
    ("month", r"([0-9]{4})/([0-9]{2})/([A-Za-z0-9_-]+)/([0-9]{4})/([0-9]{2})/([A-Za-z0-9_. -]+)$", False),
    ("year", r"([0-9]{4})/([0-9]{2})/([A-Za-z0-9_-]+)/([0-9]{4})/([A-Za-z0-9_. -]+)$", False),
    ("month", r"([0-9]{4})/([0-9]{2})/([A-Za-z0-9_-]+)/([A-Za-z0-9_-]+)/([0-9]{4})/([0-9]{2})/([A-Za-z0-9_. -]+)$",
     True),
    ("year", r"([0-9]{4})/([0-9]{2})/([A-Za-z0-9_-]+)/([A-Za-z0-9_-]+)/([0-9]{4})/([A-Za-z0-9_. -]+)$", True),
    ("quarter", r"([0-9]{4})/([0-9]{2})/([A-Za-z0-9_-]+)/([A-Za-z0-9_-]+)/([0-9]{4})/Q([0-9])/([A-Za-z0-9_. -]+)$",
     True),
)

# The extra layout of quarterly extracts filed without a folder, tried last.
QUARTER_WITHOUT_FOLDER_SQL = (
    "quarter", r"([0-9]{4})/([0-9]{2})/([A-Za-z0-9_-]+)/([0-9]{4})/Q([0-9])/([A-Za-z0-9_. -]+)$", False)


def _layout_branch(order: int, unit: str, regex: str, has_folder: bool) -> str:
    def g(i: int) -> str:
        return f"regexp_extract(path, '{regex}', {i})"

    year_g = 5 if has_folder else 4
    n_sql = f"CAST({g(year_g + 1)} AS INTEGER)" if unit != "year" else "CAST(NULL AS INTEGER)"
    return (f"SELECT path, {order} AS layout, {g(0)} AS fullname, "
            f"CAST({g(1)} AS INTEGER) AS cy, CAST({g(2)} AS INTEGER) AS cm, {g(3)} AS source, "
            f"{g(4) if has_folder else 'CAST(NULL AS VARCHAR)'} AS folder, "
            f"CAST({g(year_g)} AS INTEGER) AS year, '{unit}' AS unit, {n_sql} AS n "
            f"FROM paths WHERE regexp_matches(path, '{regex}')")


def path_info_cte(layouts=PATH_LAYOUTS_SQL) -> str:
    """Provenance of every distinct path: the first layout that matches wins."""
    return (
        "paths AS (SELECT DISTINCT path FROM report_lines),\n"
        "hits AS (" + "\nUNION ALL ".join(_layout_branch(i, *layout) for i, layout in enumerate(layouts)) + "),\n"
        "best AS (SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY path ORDER BY layout) = 1),\n"
        "info AS (SELECT p.path, b.path IS NOT NULL AS matched, b.fullname,\n"
        "  CASE WHEN b.cm BETWEEN 1 AND 12 THEN make_date(b.cy, b.cm, 1) END AS capture_date,\n"
        "  b.source, b.folder, b.year, b.unit, b.n,\n"
        "  CASE WHEN b.unit = 'year' THEN make_date(b.year, 1, 1)\n"
        "       WHEN b.unit = 'month' AND b.n BETWEEN 1 AND 12 THEN make_date(b.year, b.n, 1)\n"
        "       WHEN b.unit = 'quarter' AND b.n BETWEEN 1 AND 4 THEN make_date(b.year, 3 * b.n - 2, 1) END"
        " AS valid_from,\n"
        "  CASE WHEN b.unit = 'year' THEN make_date(b.year, 12, 31)\n"
        "       WHEN b.unit = 'month' AND b.n BETWEEN 1 AND 12 THEN last_day(make_date(b.year, b.n, 1))\n"
        "       WHEN b.unit = 'quarter' AND b.n BETWEEN 1 AND 4 THEN last_day(make_date(b.year, 3 * b.n, 1)) END"
        " AS valid_to\n"
        "  FROM paths p LEFT JOIN best b ON p.path = b.path)\n"
    )


PATH_INFO_CTE = path_info_cte()

SCAN_LINES_SQL = f"WITH {CURRENT_LINES_CTE} SELECT path, delivered_at, line_no, text FROM cur"

NUMBER_LINES_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT path, line_no, row_number() OVER (PARTITION BY path ORDER BY line_no) AS seq FROM cur"""

HEAD_PER_FILE_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT path, line_no, text FROM cur
QUALIFY row_number() OVER (PARTITION BY path ORDER BY line_no) <= 10"""

DROP_BLANK_LINES_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT path, line_no, text FROM cur WHERE NOT regexp_full_match(text, '{JAVA_WHITESPACE_CLASS}*')"""

DROP_LINES_CONTAINING_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT path, line_no, text FROM cur
WHERE {SOURCE_SEGMENT_SQL} = 'ACI' AND NOT (contains(text, 'CODE') OR contains(text, 'COUNTRY'))"""

KEEP_LINES_CONTAINING_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT path, line_no, text FROM cur WHERE {SOURCE_SEGMENT_SQL} = 'ACSA' AND contains(text, 'airport')"""

PATH_METADATA_SQL = f"""WITH {PATH_INFO_CTE}
SELECT path, matched, fullname, capture_date, source, folder, valid_from, valid_to FROM info"""

STAMP_PROVENANCE_SQL = f"""WITH {CURRENT_LINES_CTE}, {PATH_INFO_CTE}
SELECT c.path, c.line_no, i.fullname, i.capture_date, i.valid_from, i.valid_to
FROM cur c JOIN info i ON c.path = i.path WHERE i.matched"""

PERIOD_BOUNDS_SQL = f"""WITH {PATH_INFO_CTE}
SELECT DISTINCT year, unit, n, valid_from AS first_day, valid_to AS last_day FROM info WHERE matched"""

LATEST_DELIVERIES_SQL = """
WITH per_path AS (SELECT path, max(delivered_at) AS latest, count(DISTINCT delivered_at) AS deliveries
                  FROM report_lines GROUP BY path)
SELECT p.path, p.latest, p.deliveries, count(DISTINCT r.line_no) AS lines
FROM per_path p JOIN report_lines r ON r.path = p.path AND r.delivered_at = p.latest
GROUP BY p.path, p.latest, p.deliveries"""

LATE_DELIVERIES_SQL = f"""WITH {PATH_INFO_CTE}
SELECT d.path, d.delivered_at, i.capture_date,
       CAST(date_diff('day', last_day(i.capture_date), CAST(d.delivered_at AS DATE)) AS INTEGER) AS days_late
FROM (SELECT DISTINCT path, delivered_at FROM report_lines) d JOIN info i ON d.path = i.path
WHERE i.matched AND date_diff('day', last_day(i.capture_date), CAST(d.delivered_at AS DATE)) >= 60"""

REPEATED_LINE_QUARANTINE_SQL = """
SELECT path, delivered_at, line_no, any_value(text) AS text, count(*) AS copies
FROM report_lines GROUP BY path, delivered_at, line_no HAVING count(*) > 1"""


def _tokens_sql_for(sep_sql: str, sep_regex: str, text: str = "text") -> str:
    """DuckDB expression splitting ``text`` on one separator, quotes honoured."""
    field = f'{sep_regex}("(?:[^"]|"")*(?:"[^{sep_regex}]*|$)|[^{sep_regex}]*)'
    unquote = "replace(regexp_replace(x, '^\"((?:[^\"]|\"\")*)\"?', '\\1'), '\"\"', '\"')"
    return (f"list_transform(regexp_extract_all({sep_sql} || {text}, '{field}', 1), "
            f"lambda x: CASE WHEN starts_with(x, '\"') THEN {unquote} ELSE x END)")


# The fields of a current line in DuckDB: U+001F for workbook rows, ',' for
# the BTS and DB1B folders, tab for SEAPORT, '^' otherwise; '' has no fields.
TOKENS_SQL = (
    "CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN CAST([] AS VARCHAR[])"
    f" WHEN sheet IS NOT NULL THEN {_tokens_sql_for('chr(31)', chr(92) + 'x1f')}"
    f" WHEN {SOURCE_SEGMENT_SQL} IN ('BTS', 'DB1B') THEN {_tokens_sql_for(chr(39) + ',' + chr(39), ',')}"
    f" WHEN {SOURCE_SEGMENT_SQL} = 'SEAPORT' THEN {_tokens_sql_for('chr(9)', chr(92) + 't')}"
    f" ELSE {_tokens_sql_for(chr(39) + '^' + chr(39), chr(92) + '^')} END"
)

_SEPARATOR_SQL = {",": (chr(39) + "," + chr(39), ","), "^": (chr(39) + "^" + chr(39), chr(92) + "^"),
                  "\t": ("chr(9)", chr(92) + "t")}


def tokens_sql(separator: str | None = None) -> str:
    """Fields of a line in DuckDB: the file's separator, or the one a feed names."""
    if separator is None:
        return TOKENS_SQL
    sep_sql, sep_regex = _SEPARATOR_SQL[separator]
    return ("CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN CAST([] AS VARCHAR[])"
            f" WHEN sheet IS NOT NULL THEN {_tokens_sql_for('chr(31)', chr(92) + 'x1f')}"
            f" ELSE {_tokens_sql_for(sep_sql, sep_regex)} END")


def java_trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{JAVA_WHITESPACE_CLASS}+|{JAVA_WHITESPACE_CLASS}+$', '', 'g')"


TOKENIZE_LINES_SQL = f"WITH {CURRENT_LINES_CTE} SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur"

TRIM_COLUMNS_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur),
cells AS (SELECT path, line_no, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS token
          FROM tok)
SELECT path, line_no, pos,
       regexp_replace(token, '^{JAVA_WHITESPACE_CLASS}+|{JAVA_WHITESPACE_CLASS}+$', '', 'g') AS trimmed,
       regexp_replace(nullif(token, ''), '^{JAVA_WHITESPACE_CLASS}+|{JAVA_WHITESPACE_CLASS}+$', '', 'g')
         AS trimmed_nullable
FROM cells"""

STOP_AT_MARKER_SQL = f"""WITH {CURRENT_LINES_CTE},
kept AS (SELECT path, line_no, text FROM cur
         WHERE starts_with(translate(regexp_extract(path, '[^/]*$', 0), ' +', '__'), 'BTRE_Domestic_CityPair')
           AND NOT (contains(text, 'Passenger') OR contains(text, 'City-Pair'))
           AND NOT regexp_full_match(text, '{JAVA_WHITESPACE_CLASS}*')),
stops AS (SELECT path, min(line_no) AS stop FROM kept WHERE contains(text, 'Total domestic network') GROUP BY path)
SELECT k.path, k.line_no, k.text FROM kept k LEFT JOIN stops s ON k.path = s.path
WHERE s.stop IS NULL OR k.line_no < s.stop"""


def delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the latest delivery of a path changed against the one before it, by line number.

    Paths delivered once are left out; identical deliveries stay, with zeros.
    """
    return changed_lines(report_lines(spark, root))


def changed_lines(lines: DataFrame) -> DataFrame:
    """``delivery_changes`` of any table of report lines."""
    stamps = lines.select("path", "delivered_at", block_of("line_no").alias("_block")).distinct()
    newest_first = Window.partitionBy("path").orderBy(F.desc("delivered_at"))
    pairs = (stamps.select("path", "delivered_at").distinct()
             .select("path", F.col("delivered_at").alias("previous"), F.lag("delivered_at").over(newest_first).alias("latest"),
                     F.row_number().over(newest_first).alias("n")).where("n = 2").drop("n"))
    # Deliveries meet the lines block by block, so a large file is spread over many tasks.
    blocks = stamps.select("path", "_block").distinct().join(pairs, "path")
    rows = lines.withColumn("_block", block_of("line_no")).join(blocks, ["path", "_block"]).where("delivered_at >= previous")
    line = F.struct("text", "sheet")
    both = rows.groupBy("path", "_block", "line_no", "previous", "latest").agg(
        F.max(F.when(F.col("delivered_at") == F.col("previous"), line)).alias("old"),
        F.max(F.when(F.col("delivered_at") == F.col("latest"), line)).alias("new"))
    same = F.col("old").eqNullSafe(F.col("new"))
    kinds = {"added": F.col("old").isNull(), "removed": F.col("new").isNull(),
             "changed": F.col("old").isNotNull() & F.col("new").isNotNull() & ~same, "unchanged": same}
    return both.groupBy("path", "previous", "latest").agg(*[F.count_if(rule).alias(name) for name, rule in kinds.items()])


# Reference SQL (DuckDB dialect) of ``delivery_changes``.
DELIVERY_CHANGES_SQL = """
WITH stamps AS (SELECT DISTINCT path, delivered_at FROM report_lines),
ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY delivered_at DESC) AS n FROM stamps),
pairs AS (SELECT a.path, b.delivered_at AS previous, a.delivered_at AS latest
          FROM ranked a JOIN ranked b ON a.path = b.path AND a.n = 1 AND b.n = 2),
lines AS (SELECT DISTINCT path, delivered_at, line_no, text, sheet FROM report_lines),
olds AS (SELECT l.* FROM lines l JOIN pairs p ON l.path = p.path AND l.delivered_at = p.previous),
news AS (SELECT l.* FROM lines l JOIN pairs p ON l.path = p.path AND l.delivered_at = p.latest),
both_sides AS (
  SELECT coalesce(o.path, n.path) AS path, o.path IS NULL AS is_added, n.path IS NULL AS is_removed,
         o.text IS NOT DISTINCT FROM n.text AND o.sheet IS NOT DISTINCT FROM n.sheet AS is_same
  FROM olds o FULL JOIN news n ON o.path = n.path AND o.line_no = n.line_no)
SELECT p.path, p.previous, p.latest, count(*) FILTER (is_added) AS added, count(*) FILTER (is_removed) AS removed,
       count(*) FILTER (NOT is_added AND NOT is_removed AND NOT is_same) AS changed,
       count(*) FILTER (NOT is_added AND NOT is_removed AND is_same) AS unchanged
FROM pairs p JOIN both_sides b ON p.path = b.path GROUP BY ALL"""
