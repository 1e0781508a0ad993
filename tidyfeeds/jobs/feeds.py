"""Publisher feeds as jobs: raw report lines in, fact rows (or the feed's own
columns) out.

Each ``feed_*`` job reads ``report_lines`` under ``root`` and runs one
conversion from ``tidyfeeds.plans.feeds``.  ``conform_all_feeds`` appends
every fact feed into one table tagged with the feed's name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeeds.jobs.common import staged_current_lines
from tidyfeeds.jobs.lines import (
    CURRENT_LINES_CTE,
    JAVA_WHITESPACE_CLASS,
    PATH_LAYOUTS_SQL,
    QUARTER_WITHOUT_FOLDER_SQL,
    SOURCE_SEGMENT_SQL,
    java_trim_sql,
    path_info_cte,
    tokens_sql,
)
from tidyfeeds.operators.ordered import global_rank
from tidyfeeds.plans import feeds as fd
from tidyfeeds.plans.spec import FeedSpec, rows_before_outputs, run_feed
from tidyfeeds.schema import FACT_COLUMNS, FACT_SCHEMA, conform_facts as conform
from tidyfeeds.sources.landing import report_lines

# Month the dimension jobs use when none is given.
DEFAULT_AS_OF = "2015-02"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return report_lines(spark, root)


def feed_aci(spark: SparkSession, root: str) -> DataFrame:
    """World airport traffic reports to airport facts."""
    return run_feed(fd.ACI, _lines(spark, root))


def feed_acsa(spark: SparkSession, root: str) -> DataFrame:
    """Airport movement sheets to airport facts, period from each row."""
    return run_feed(fd.ACSA, _lines(spark, root))


def feed_albatross_years(spark: SparkSession, root: str) -> DataFrame:
    """Multi-year airport tables to one fact row per airport and year."""
    return run_feed(fd.ALBATROSS, _lines(spark, root))


def feed_albatross_slice(spark: SparkSession, root: str, year: int = 2013) -> DataFrame:
    """Multi-year airport tables cut to ten text fields and one year's four."""
    return fd.feed_albatross_slice(_lines(spark, root), year)


def feed_anac_flat(spark: SparkSession, root: str) -> DataFrame:
    """Flat airport totals sheets to airport facts."""
    return run_feed(fd.ANAC_FLAT, _lines(spark, root))


def feed_anac_sections(spark: SparkSession, root: str) -> DataFrame:
    """Outlined airport sheets to regular domestic and international rows."""
    return fd.feed_anac_sections(_lines(spark, root))


def feed_anac_totals(spark: SparkSession, root: str) -> DataFrame:
    """Outlined airport sheets to seven columns merged per airport."""
    return fd.feed_anac_totals(_lines(spark, root))


def feed_btre_domestic(spark: SparkSession, root: str) -> DataFrame:
    """Domestic city-pair sheets to city-pair facts."""
    return run_feed(fd.BTRE_DOMESTIC, _lines(spark, root))


def feed_btre_airport_pairs(spark: SparkSession, root: str) -> DataFrame:
    """International airport-pair sheets, destination filled down."""
    return run_feed(fd.BTRE_AIRPORT_PAIRS, _lines(spark, root))


def feed_btre_country_airline(spark: SparkSession, root: str) -> DataFrame:
    """Airline-by-country sheets to passenger and load-factor facts."""
    return run_feed(fd.BTRE_COUNTRY_AIRLINE, _lines(spark, root))


def feed_bts_t100(spark: SparkSession, root: str) -> DataFrame:
    """Segment extracts to passenger, movement and seat facts."""
    return run_feed(fd.BTS_T100, _lines(spark, root))


def feed_bts_db1b(spark: SparkSession, root: str) -> DataFrame:
    """Itinerary market extracts to one airport-pair fact per record."""
    return run_feed(fd.BTS_DB1B, _lines(spark, root))


def feed_clac(spark: SparkSession, root: str) -> DataFrame:
    """Airline city-pair sheets; month from the row, year from the path."""
    return run_feed(fd.CLAC, _lines(spark, root))


def feed_destatis_domestic(spark: SparkSession, root: str) -> DataFrame:
    """Domestic origin-by-airport matrix to airport-pair facts."""
    return run_feed(fd.DESTATIS_DOMESTIC, _lines(spark, root))


def feed_destatis_airports(spark: SparkSession, root: str, arrival: bool = False) -> DataFrame:
    """International matrix rows of airport codes, the German airport as destination."""
    return run_feed(fd.destatis_international(arrival=arrival, countries=False), _lines(spark, root))


def feed_destatis_countries(spark: SparkSession, root: str, arrival: bool = False) -> DataFrame:
    """International matrix rows of country names."""
    return run_feed(fd.destatis_international(arrival=arrival, countries=True), _lines(spark, root))


def feed_dgca(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Monthly airline passengers; the year defaults to the path's."""
    return fd.feed_dgca(_lines(spark, root), year)


def feed_dhmi(spark: SparkSession, root: str) -> DataFrame:
    """Monthly airport passenger sheets, up to the national total."""
    return run_feed(fd.DHMI, _lines(spark, root))


def feed_icao(spark: SparkSession, root: str) -> DataFrame:
    """Airport statistics rows with measures routed by category."""
    return run_feed(fd.ICAO, _lines(spark, root))


def feed_indonesia(spark: SparkSession, root: str) -> DataFrame:
    """Caret-separated airport totals, period from the path."""
    return run_feed(fd.INDONESIA, _lines(spark, root))


def feed_kac(spark: SparkSession, root: str) -> DataFrame:
    """Two-way route rows to one-way airport-pair-airline facts."""
    return run_feed(fd.KAC, _lines(spark, root))


def feed_mx_city_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Twelve monthly city-pair columns to monthly city-pair facts."""
    return run_feed(fd.MX_CITY_PAIRS, _lines(spark, root))


def feed_mx_airports(spark: SparkSession, root: str) -> DataFrame:
    """Monthly airport rows to domestic and international monthly facts."""
    return fd.feed_mx_airports(_lines(spark, root))


def feed_segment_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily route sales reports to ten typed columns."""
    return fd.feed_segment_sales(_lines(spark, root))


def dim_airports(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Airports valid through the month ``as_of``."""
    return fd.dim_airports(_lines(spark, root), as_of)


def dim_cities(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cities valid through the month ``as_of``."""
    return fd.dim_cities(_lines(spark, root), as_of)


def dim_airlines(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Airlines valid through the month ``as_of``."""
    return fd.dim_airlines(_lines(spark, root), as_of)


def dim_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country lines, header included."""
    return fd.dim_countries(_lines(spark, root))


# Fact feeds in the order they are appended into the conformed table.
FACT_FEED_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "feed_aci": feed_aci,
    "feed_acsa": feed_acsa,
    "feed_albatross_years": feed_albatross_years,
    "feed_anac_flat": feed_anac_flat,
    "feed_anac_sections": feed_anac_sections,
    "feed_btre_domestic": feed_btre_domestic,
    "feed_btre_airport_pairs": feed_btre_airport_pairs,
    "feed_btre_country_airline": feed_btre_country_airline,
    "feed_bts_t100": feed_bts_t100,
    "feed_bts_db1b": feed_bts_db1b,
    "feed_clac": feed_clac,
    "feed_destatis_domestic": feed_destatis_domestic,
    "feed_destatis_airports": feed_destatis_airports,
    "feed_destatis_countries": feed_destatis_countries,
    "feed_dhmi": feed_dhmi,
    "feed_icao": feed_icao,
    "feed_indonesia": feed_indonesia,
    "feed_kac": feed_kac,
    "feed_mx_city_pairs": feed_mx_city_pairs,
    "feed_mx_airports": feed_mx_airports,
}


def conform_facts(spark: SparkSession, root: str) -> DataFrame:
    """Airport movement facts projected onto exactly the 52 fact columns."""
    rows = feed_acsa(spark, root)
    return conform(rows, {"no_such_column": F.lit(1)})


# The conversion behind each fact feed job, taking report lines.
FACT_FEED_CONVERSIONS: dict[str, Callable[..., DataFrame]] = {
    "feed_aci": fd.FEEDS["aci"],
    "feed_acsa": fd.FEEDS["acsa"],
    "feed_albatross_years": fd.FEEDS["albatross_years"],
    "feed_anac_flat": fd.FEEDS["anac_flat"],
    "feed_anac_sections": fd.FEEDS["anac_sections"],
    "feed_btre_domestic": fd.FEEDS["btre_domestic"],
    "feed_btre_airport_pairs": fd.FEEDS["btre_airport_pairs"],
    "feed_btre_country_airline": fd.FEEDS["btre_country_airline"],
    "feed_bts_t100": fd.FEEDS["bts_t100"],
    "feed_bts_db1b": fd.FEEDS["bts_db1b"],
    "feed_clac": fd.FEEDS["clac"],
    "feed_destatis_domestic": fd.FEEDS["destatis_domestic"],
    "feed_destatis_airports": fd.FEEDS["destatis_airports_dep"],
    "feed_destatis_countries": fd.FEEDS["destatis_countries_dep"],
    "feed_dhmi": fd.FEEDS["dhmi"],
    "feed_icao": fd.FEEDS["icao"],
    "feed_indonesia": fd.FEEDS["indonesia"],
    "feed_kac": fd.FEEDS["kac"],
    "feed_mx_city_pairs": fd.FEEDS["mx_city_pairs_nac"],
    "feed_mx_airports": fd.FEEDS["mx_airports"],
}


def conform_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Every fact feed appended into one table, tagged with the feed's name.

    The deliveries are reduced to current lines once and every feed reads
    that staged table.
    """
    staged = staged_current_lines(spark, root)
    out = None
    for name, convert in FACT_FEED_CONVERSIONS.items():
        rows = convert(staged, current=True).select(F.lit(name).alias("feed"), *FACT_COLUMNS, "line_no")
        out = rows if out is None else out.unionByName(rows)
    return out


def ordered_export(spark: SparkSession, root: str) -> DataFrame:
    """Segment facts in export order: per file, all pax rows, then movs, then seats.

    ``rank`` is the 1-based position in that order, computed without
    gathering the rows in one task.
    """
    rows = feed_bts_t100(spark, root)
    out = F.when(F.col("metric") == "pax", 1).when(F.col("metric") == "movs", 2).otherwise(3)
    rows = rows.select("fullname", out.cast("int").alias("out"), "line_no", "metric", "tottot")
    ranked = global_rank(rows, ["fullname", "out", "line_no"], output="rank")
    return ranked.select("fullname", "out", "line_no", "rank", "metric", "tottot")


# ---------------------------------------------------------------- user specs


def custom_feed(spark: SparkSession, root: str, spec: FeedSpec | dict | None = None) -> DataFrame:
    """Run a user's spec of operator parameters over the report lines.

    ``spec`` is a ``FeedSpec`` or a plain dict of its parameters.  The
    default converts the caret-separated airport totals with a spec written
    the way a user would, from field positions and constants.
    """
    if spec is None:
        spec = {
            "name": "user_airport_totals",
            "source": "INDONESIA",
            "separator": "^",
            "constants": {"paxsource": "INDONESIA", "metric": "pax"},
            "fields": lambda: {
                "paxtype": F.col("tokens")[0],
                "origin_airport_iata": F.get(F.col("tokens"), 3),
                "tottot": fd.count(4, "."),
            },
            "drop_rows": lambda: F.col("tottot").isNull(),
        }
    if isinstance(spec, dict):
        spec = FeedSpec(**spec)
    return run_feed(spec, _lines(spark, root))


def custom_rules(spark: SparkSession, root: str) -> DataFrame:
    """User-written rules in the operator slots: a line predicate, a splitter,
    a transform and a row predicate, one of them a vectorised pandas UDF."""
    from tidyfeeds.plans.rules import title_case

    def splitter() -> dict:
        city, country = fd.split_once(fd.f(1), ", ")
        return {"origin_city_name": title_case(city), "origin_country_iata": F.upper(fd.trim_java(country))}

    spec = FeedSpec(
        name="user_rules",
        source="ACI",
        skip_words=("CODE", "COUNTRY"),
        skip_blank=True,
        constants={"paxtype": "airport", "paxsource": "ACI", "metric": "pax"},
        fields=lambda: {**splitter(), "origin_airport_iata": fd.trim_java(fd.f(2)), "tottot": fd.count(3, " ")},
        transform=lambda: {"tottot": F.when(F.col("tottot") >= 0, F.col("tottot"))},
        drop_rows=lambda: F.col("origin_airport_iata").isNull() | (F.length("origin_airport_iata") != 3),
    )
    return run_feed(spec, _lines(spark, root))


def feed_rows(spec: FeedSpec, spark: SparkSession, root: str) -> DataFrame:
    """A feed's working rows before the output stage (for inspection)."""
    return rows_before_outputs(spec, _lines(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of some feeds above, over views named after
# the landing tables.  The tests run it beside the Spark jobs and compare.

_SQL_TYPES = {"string": "VARCHAR", "date": "DATE", "boolean": "BOOLEAN", "double": "DOUBLE"}


def facts_select_sql(values: dict[str, str]) -> str:
    """The 52 fact columns (named values, typed nulls elsewhere) and line_no."""
    cols = [f"CAST({values.get(f.name, 'NULL')} AS {_SQL_TYPES[f.dataType.simpleString()]}) AS {f.name}"
            for f in FACT_SCHEMA.fields]
    return ", ".join(cols + ["line_no"])


def count_sql(expr: str, thousands: str | None = None) -> str:
    """A count in DuckDB: separators removed, trimmed, a decimal truncated toward zero."""
    s = java_trim_sql(f"replace({expr}, '{thousands}', '')" if thousands else expr)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT) END")


def feed_rows_sql(file_filter: str, line_filter: str = "TRUE", separator: str | None = None,
                  layouts=PATH_LAYOUTS_SQL) -> str:
    """Current lines of the selected files with tokens and path provenance."""
    return f"""WITH {CURRENT_LINES_CTE}, {path_info_cte(layouts)},
tok AS (SELECT path, line_no, text, {tokens_sql(separator)} AS tokens FROM cur WHERE {file_filter}),
rows AS (SELECT t.*, i.fullname, i.capture_date, i.valid_from, i.valid_to, i.year AS path_year
         FROM tok t JOIN info i ON t.path = i.path WHERE i.matched AND ({line_filter}))"""


_NAME_SQL = "translate(regexp_extract(path, '[^/]*$', 0), ' +', '__')"
_NOT_BLANK_SQL = f"NOT regexp_full_match(text, '{JAVA_WHITESPACE_CLASS}*')"

FEED_ACI_SQL = feed_rows_sql(
    f"{SOURCE_SEGMENT_SQL} = 'ACI'",
    f"NOT (contains(text, 'CODE') OR contains(text, 'COUNTRY')) AND {_NOT_BLANK_SQL}",
) + "\nSELECT " + facts_select_sql({
    "paxtype": "'airport'", "paxsource": "'ACI'", "metric": "'pax'",
    "fullname": "fullname", "capture_date": "capture_date", "valid_from": "valid_from", "valid_to": "valid_to",
    "origin_airport_iata": java_trim_sql("tokens[3]"),
    "origin_city_name": java_trim_sql("CASE WHEN strpos(tokens[2], ', ') > 0 "
                                      "THEN tokens[2][:strpos(tokens[2], ', ') - 1] ELSE tokens[2] END"),
    "origin_country_iata": java_trim_sql("CASE WHEN strpos(tokens[2], ', ') > 0 "
                                         "THEN tokens[2][strpos(tokens[2], ', ') + 2:] END"),
    "tottot": count_sql("tokens[4]", " "),
}) + " FROM rows"

FEED_INDONESIA_SQL = feed_rows_sql(f"{SOURCE_SEGMENT_SQL} = 'INDONESIA'", separator="^") + "\nSELECT " + \
    facts_select_sql({
        "paxtype": "tokens[1]", "paxsource": "'INDONESIA'",
        "fullname": "fullname", "capture_date": "capture_date", "valid_from": "valid_from", "valid_to": "valid_to",
        "origin_airport_iata": "tokens[4]", "tottot": count_sql("tokens[5]", "."),
    }) + " FROM rows"

FEED_BTS_DB1B_SQL = feed_rows_sql(
    f"starts_with({_NAME_SQL}, 'db1b_market')", "NOT contains(text, 'ItinID')", separator=",",
    layouts=PATH_LAYOUTS_SQL + (QUARTER_WITHOUT_FOLDER_SQL,),
) + "\nSELECT " + facts_select_sql({
    "paxtype": "'airportpair'", "paxsource": "'DB1B'", "segment": "FALSE",
    "fullname": "fullname", "capture_date": "capture_date", "valid_from": "valid_from", "valid_to": "valid_to",
    "origin_airport_iata": "replace(tokens[9], '\"', '')", "origin_country_iata": "replace(tokens[10], '\"', '')",
    "destination_airport_iata": "replace(tokens[18], '\"', '')",
    "destination_country_iata": "replace(tokens[19], '\"', '')",
    "deptot": "CASE WHEN regexp_full_match(" + java_trim_sql("replace(tokens[34], '\"', '')")
              + ", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST("
              + java_trim_sql("replace(tokens[34], '\"', '')") + " AS DOUBLE) END",
}) + " FROM rows"

# The month names in field order, with their 1-based position.
MONTHS_SQL = "(VALUES " + ", ".join(f"({i + 1}, '{m}')" for i, m in enumerate(fd.MONTHS)) + ") AS m(pos, month)"


def _row_period_sql(year: str, month: str) -> tuple[str, str]:
    y, m = count_sql(year), count_sql(month)
    start = f"CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 THEN make_date({y}, {m}, 1) END"
    return start, f"last_day({start})"


_T100_FROM, _T100_TO = _row_period_sql("tokens[45]", "tokens[47]")
_T100_VALUES = {
    "paxtype": "'citypairairline'", "paxsource": "'BTS'", "segment": "TRUE",
    "fullname": "fullname", "capture_date": "capture_date", "valid_from": _T100_FROM, "valid_to": _T100_TO,
    "airline_iata": "tokens[11]", "airline_name": "tokens[13]",
    "origin_city_iata": "tokens[23]", "origin_city_name": "split_part(tokens[24], ',', 1)",
    "origin_country_iata": "tokens[28]", "origin_country_name": "tokens[29]",
    "destination_city_iata": "tokens[33]", "destination_city_name": "split_part(tokens[34], ',', 1)",
    "destination_country_iata": "tokens[39]", "destination_country_name": "tokens[40]",
}
FEED_BTS_T100_SQL = feed_rows_sql(
    f"starts_with({_NAME_SQL}, 'T100_SEGMENT_ALL_CARRIER')", "NOT contains(text, 'DEPARTURES')", separator=",",
) + "\n" + "\nUNION ALL\n".join(
    "SELECT " + facts_select_sql({**_T100_VALUES, "metric": f"'{metric}'", "tottot": count_sql(f"tokens[{i + 1}]")})
    + " FROM rows"
    for metric, i in (("pax", 4), ("movs", 1), ("seats", 3))
)

_MX_SKIP = ("ESTADISTICA", "SERVICIO", "CIUDADES", "ORIGEN", "DESTINO", "TOTAL", "T O T A L", "VUELOS")
FEED_MX_CITY_PAIRS_SQL = feed_rows_sql(
    f"starts_with({_NAME_SQL}, 'mx_citypairs')",
    f"{_NOT_BLANK_SQL} AND NOT (" + " OR ".join(f"contains(text, '{w}')" for w in _MX_SKIP) + ")",
) + f""",
unp AS (SELECT r.*, m.pos, {count_sql('r.tokens[15 + m.pos]')} AS value,
               CASE WHEN r.path_year BETWEEN 1 AND 9999 THEN make_date(r.path_year, m.pos, 1) END AS month_start,
               {java_trim_sql('r.tokens[1]')} AS o, {java_trim_sql('r.tokens[2]')} AS d
        FROM rows r, {MONTHS_SQL} WHERE len(r.tokens) >= 15 + m.pos)
SELECT CAST(pos AS INTEGER) AS pos, """ + facts_select_sql({
    "paxtype": "'citypair'", "paxsource": "'MX'",
    "fullname": "fullname", "capture_date": "capture_date", "valid_from": "month_start",
    "valid_to": "last_day(month_start)", "origin_city_name": "o", "destination_city_name": "d", "tottot": "value",
}) + " FROM unp WHERE value IS NOT NULL AND value <> 0 AND o IS NOT NULL AND o <> '' AND d IS NOT NULL AND d <> ''"

DIM_COUNTRIES_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT line_no, {tokens_sql('^')} AS tokens FROM cur WHERE {_NAME_SQL} = 'countries_ref.csv')
SELECT line_no, tokens[1] AS country_code, tokens[2] AS country_name, tokens[3] AS continent_code,
       tokens[4] AS continent_name
FROM tok"""

_ACSA_FROM, _ACSA_TO = _row_period_sql("tokens[5]", "tokens[6]")
_ACSA_MEASURES = ("arrdom", "arrint", "arrtot", "depdom", "depint", "deptot", "tottot")
FEED_ACSA_SQL = feed_rows_sql(f"{SOURCE_SEGMENT_SQL} = 'ACSA'", "contains(text, 'airport')") + "\nSELECT " + \
    facts_select_sql({
        "paxtype": "tokens[1]", "paxsource": "'ACSA'",
        "fullname": "fullname", "capture_date": "capture_date", "valid_from": _ACSA_FROM, "valid_to": _ACSA_TO,
        "origin_airport_iata": java_trim_sql("tokens[2]"), "origin_airport_icao": java_trim_sql("tokens[3]"),
        "origin_airport_name": java_trim_sql("tokens[4]"),
        **{m: f"nullif({count_sql(f'tokens[{7 + i}]')}, 0)" for i, m in enumerate(_ACSA_MEASURES)},
    }) + " FROM rows"

_DHMI_SKIP = ("YILI", "TÜM UÇAK TRAFİĞİ", "YILI OCAK AYI", "Havalimanları", "İç Hat", "Dış Hat", "Toplam",
              "Kesin Olmayan", "Hava Alanları", "Havaalanları", "Gelen-Giden", "Passenger Traffic", "Yolcu Trafiği")
FEED_DHMI_SQL = feed_rows_sql(
    f"{SOURCE_SEGMENT_SQL} = 'DHMI'", "NOT (" + " OR ".join(f"contains(text, '{w}')" for w in _DHMI_SKIP) + ")",
) + """,
stops AS (SELECT path, min(line_no) AS stop FROM rows WHERE contains(text, 'DHMİ TOPLAMI') GROUP BY path),
kept AS (SELECT r.*, nullif(""" + java_trim_sql("replace(replace(r.tokens[1], chr(9), ''), '(*)', '')") + """, '') AS name
         FROM rows r LEFT JOIN stops s ON r.path = s.path WHERE s.stop IS NULL OR r.line_no < s.stop)
SELECT """ + facts_select_sql({
    "paxtype": "'airport'", "paxsource": "'DHMI'",
    "fullname": "fullname", "capture_date": "capture_date", "valid_from": "valid_from", "valid_to": "valid_to",
    "origin_airport_name": "name", "totdom": count_sql("tokens[5]"), "totint": count_sql("tokens[6]"),
    "tottot": count_sql("tokens[7]"),
}) + " FROM kept WHERE name IS NOT NULL"

FEED_BTRE_DOMESTIC_SQL = feed_rows_sql(
    f"starts_with({_NAME_SQL}, 'BTRE_Domestic_CityPair')",
    f"NOT (contains(text, 'Passenger') OR contains(text, 'City-Pair')) AND {_NOT_BLANK_SQL}",
) + """,
stops AS (SELECT path, min(line_no) AS stop FROM rows WHERE contains(text, 'Total domestic network') GROUP BY path),
kept AS (SELECT r.*, regexp_split_to_array(r.tokens[2], ' *- *') AS p
         FROM rows r LEFT JOIN stops s ON r.path = s.path WHERE s.stop IS NULL OR r.line_no < s.stop),
parts AS (SELECT *, len(p) - coalesce(nullif(list_position(list_transform(list_reverse(p), lambda x: x <> ''), true), 0)
                                      - 1, len(p)) AS n
          FROM kept)
SELECT """ + facts_select_sql({
    "paxtype": "'citypair'", "paxsource": "'BTRE'",
    "fullname": "fullname", "capture_date": "capture_date", "valid_from": "valid_from", "valid_to": "valid_to",
    "origin_city_name": java_trim_sql("CASE WHEN n >= 1 THEN p[1] END"),
    "destination_city_name": java_trim_sql("CASE WHEN n >= 2 THEN p[2] END"),
    "tottot": count_sql("tokens[4]", " "),
}) + " FROM parts"


def _filled_sql(expr: str) -> str:
    """Fill-down of one field over a file's rows (null and '' inherit)."""
    return (f"coalesce(last_value(CASE WHEN {expr} <> '' THEN {expr} END IGNORE NULLS) OVER w, "
            f"first_value({expr}) OVER w)")


_KAC_LEGS = (("arrdom", 8, False), ("depdom", 9, True), ("arrint", 11, True), ("depint", 12, False))
FEED_KAC_SQL = feed_rows_sql(f"{SOURCE_SEGMENT_SQL} = 'KAC'", "NOT contains(text, 'total')", separator="^") + """,
filled AS (SELECT rows.*, """ + ", ".join(f"{_filled_sql(f'tokens[{i + 1}]')} AS e{i}" for i in range(3, 7)) + """
           FROM rows WINDOW w AS (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
legs AS (""" + "\nUNION ALL ".join(
    f"SELECT *, '{name}' AS dir, {'e5' if swapped else 'e3'} AS o_iata, {'e6' if swapped else 'e4'} AS o_name, "
    f"{'e3' if swapped else 'e5'} AS d_iata, {'e4' if swapped else 'e6'} AS d_name, "
    f"{count_sql(f'tokens[{field + 1}]', ',')} AS value FROM filled"
    for name, field, swapped in _KAC_LEGS
) + """)
SELECT dir, """ + facts_select_sql({
    "paxtype": "'airportpairairline'", "paxsource": "'KAC'",
    "fullname": "fullname", "capture_date": "capture_date", "valid_from": "valid_from", "valid_to": "valid_to",
    "origin_airport_iata": "o_iata", "origin_airport_name": "o_name",
    "destination_airport_iata": "d_iata", "destination_airport_name": "d_name",
    "airline_icao": "tokens[8]", "tottot": "value",
}) + " FROM legs WHERE value IS NOT NULL"
