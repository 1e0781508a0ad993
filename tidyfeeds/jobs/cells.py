"""Jobs that show one field operator at work on the publisher files it serves.

Each job reads the current lines of one kind of file, splits them into
fields and applies one operator (split, copy, unpivot, fill-down, parse,
filter ...), returning the line key and the operator's result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeeds.functions.dates import month_bounds, month_number, normalize_date
from tidyfeeds.functions.dates import row_period as row_period_fn
from tidyfeeds.functions.numbers import parse_amount, parse_count, parse_grouped_count
from tidyfeeds.functions.text import first_part, null_sentinels as null_sentinels_fn
from tidyfeeds.functions.text import remove_literals, strip_markers as strip_markers_fn
from tidyfeeds.functions.text import strip_revision_marks, trim_java
from tidyfeeds.jobs.common import current
from tidyfeeds.jobs.feeds import MONTHS_SQL, count_sql
from tidyfeeds.jobs.lines import (
    CURRENT_LINES_CTE,
    JAVA_WHITESPACE_CLASS,
    SOURCE_SEGMENT_SQL,
    TOKENS_SQL,
    java_trim_sql,
    tokens_sql,
)
from tidyfeeds.operators.filters import code_length_kind, drop_rows_by_label as drop_by_label
from tidyfeeds.operators.filters import is_airport, is_city, is_missing, valid_through
from tidyfeeds.operators.lines import drop_blank_lines, drop_lines_containing, keep_lines_containing
from tidyfeeds.operators.ordered import coalesce_by_key as coalesce_op
from tidyfeeds.operators.ordered import fill_down as fill_down_op
from tidyfeeds.operators.ordered import flatten_sections as flatten_op
from tidyfeeds.operators.reshape import add_defaults as add_defaults_fn
from tidyfeeds.operators.reshape import concat_columns as concat_fn
from tidyfeeds.operators.reshape import copy_field as copy_fn
from tidyfeeds.operators.reshape import fan_out as fan_out_op
from tidyfeeds.operators.reshape import field, project_output as project_op
from tidyfeeds.operators.reshape import route_by_category as route_fn
from tidyfeeds.operators.reshape import split_field as split_fn
from tidyfeeds.operators.reshape import split_name_code as split_name_code_fn
from tidyfeeds.operators.reshape import unpivot_columns as unpivot_op
from tidyfeeds.plans import feeds as fd

f = field


def _count(c: Column, thousands: str | None = None) -> Column:
    return parse_count(c, thousands).cast("double")


def _feed_lines(spark: SparkSession, root: str, spec: fd.FeedSpec, path_info: bool = False) -> DataFrame:
    """Current lines of a feed's files after its line filters (skip, blank, keep)."""
    df = current(spark, root, source=spec.source, stem=spec.stem, name_regex=spec.name_regex,
                 path_info=path_info)
    df = drop_lines_containing(df, spec.skip_words)
    if spec.skip_blank:
        df = drop_blank_lines(df)
    if spec.keep_words:
        df = keep_lines_containing(df, spec.keep_words)
    return df


# ---------------------------------------------------------------- splitting and naming


def pick_fields(spark: SparkSession, root: str) -> DataFrame:
    """Route fields of the KAC files by position, as text (absent fields null)."""
    df = current(spark, root, source="KAC")
    return df.select("path", "line_no", f(3).alias("orig_iata"), f(5).alias("dest_iata"),
                     f(7).alias("airline_icao"), f(10).alias("totdom"))


def split_field(spark: SparkSession, root: str) -> DataFrame:
    """Split the domestic city pair 'A - B' into origin and destination."""
    df = current(spark, root, stem=fd.BTRE_DOMESTIC.stem)
    parts = split_fn(f(1), ["origin", "destination"], " *- *")
    return df.select("path", "line_no", parts["origin"].alias("origin"),
                     parts["destination"].alias("destination"))


def copy_field(spark: SparkSession, root: str) -> DataFrame:
    """The outline label copied under three names, for three later rules."""
    df = current(spark, root, stem="anac_mensal")
    copies = copy_fn(f(1), ["label_icao", "label_name", "label_kind"])
    return df.select("path", "line_no", *[c.alias(n) for n, c in copies.items()])


def split_name_code(spark: SparkSession, root: str) -> DataFrame:
    """Airport name and code from 'Name (CODE)' labels of the ICAO files."""
    df = current(spark, root, source="ICAO_DATAPLUS")
    name, code = split_name_code_fn(f(3))
    return df.select("path", "line_no", name.alias("name"), code.alias("code"))


def add_defaults(spark: SparkSession, root: str) -> DataFrame:
    """The twelve month fields of city-pair sheets, '0' where the row is short."""
    df = current(spark, root, stem="mx_citypairs")
    cols = add_defaults_fn({f"m{i + 1:02d}": (15 + i, "0") for i in range(12)})
    return df.select("path", "line_no", *[c.alias(n) for n, c in cols.items()])


def concat_columns(spark: SparkSession, root: str) -> DataFrame:
    """'year-month' text of airport movement rows (a missing part prints empty)."""
    df = current(spark, root, source="ACSA").filter(f(0) == "airport")
    return df.select("path", "line_no", concat_fn([f(4), f(5)], "-").alias("period_text"))


def transform_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite three columns at once from the raw month field and the path year."""
    df = _feed_lines(spark, root, fd.CLAC, path_info=True)
    raw = f(8)
    month = fd.strict_int(raw)
    start, end = month_bounds(F.col("valid_year"), month)
    out = df.withColumns({"month_raw": raw, "valid_from": start, "valid_to": end})
    return out.select("path", "line_no", "month_raw", "valid_from", "valid_to")


def project_output(spark: SparkSession, root: str) -> DataFrame:
    """Country lines projected in order, with a constant and an unknown source."""
    df = current(spark, root, name_regex=r"^countries_ref[.]csv$")
    named = df.withColumns({"f0": f(0), "f1": f(1), "f2": f(2), "f3": f(3)})
    return project_op(named, [
        ("path", None), ("line_no", None),
        ("code", ("source", "f0")), ("name", ("source", "f1")),
        ("continent", ("source", "f2")), ("continent_name", ("source", "f3")),
        ("kind", ("const", "country")), ("missing", ("source", "no_such_field")),
    ])


# ---------------------------------------------------------------- reshaping


def unpivot_columns(spark: SparkSession, root: str) -> DataFrame:
    """Monthly city-pair columns to one row per present month field."""
    df = _feed_lines(spark, root, fd.MX_CITY_PAIRS)
    out = unpivot_op(df, fd.MX_MONTH_FIELDS, name_col="month", value_col="value", pos_col="pos")
    return out.select("path", "line_no", F.col("pos").cast("int"), "month",
                      f(0).alias("origin"), f(1).alias("destination"), "value")


def fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Three metric rows (pax, movs, seats) per segment line, in one pass."""
    df = _feed_lines(spark, root, fd.BTS_T100)
    outs = [{"metric": F.lit(m), "value": _count(f(i))} for m, i in (("pax", 4), ("movs", 1), ("seats", 3))]
    return fan_out_op(df.select("path", "line_no", "tokens"), outs).select("path", "line_no", "metric", "value")


def route_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and totals routed to domestic or international columns."""
    df = _feed_lines(spark, root, fd.ICAO)
    routed = route_fn(f(5), _count(f(9)), _count(f(10)), _count(f(11)))
    order = ("depdom", "arrdom", "totdom", "depint", "arrint", "totint")
    return df.select("path", "line_no", *[routed[c].alias(c) for c in order])


def directed_legs(spark: SparkSession, root: str) -> DataFrame:
    """Two-way KAC route rows as one-way legs: forward and swapped."""
    df = _feed_lines(spark, root, fd.KAC)
    df = df.withColumns({f"e{i}": f(i) for i in range(3, 7)})
    df = fill_down_op(df, [f"e{i}" for i in range(3, 7)])
    legs = [
        {"direction": F.lit("forward"), "origin": F.col("e3"), "destination": F.col("e5"),
         "value": _count(f(8), ","), "_keep": _count(f(8), ",").isNotNull()},
        {"direction": F.lit("swapped"), "origin": F.col("e5"), "destination": F.col("e3"),
         "value": _count(f(9), ","), "_keep": _count(f(9), ",").isNotNull()},
    ]
    out = fan_out_op(df.select("path", "line_no", "tokens", "e3", "e5"), legs)
    return out.select("path", "line_no", "direction", "origin", "destination", "value")


# ---------------------------------------------------------------- row filters


def drop_rows_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Outline rows whose label is not the national total nor names the regulator."""
    df = current(spark, root, stem="anac_mensal").withColumn("label", trim_java(f(1)))
    return drop_by_label(df, "label", contains=("ANAC",), equals=("NACIONAL",)).select("path", "line_no", "label")


def drop_rows_missing(spark: SparkSession, root: str) -> DataFrame:
    """January values of airport rows kept under each missing-value mode."""
    df = current(spark, root, stem="mx_airports").withColumn("value", f(5))
    parts = [df.filter(~is_missing("value", mode)).select("path", "line_no", F.lit(mode).alias("mode"), "value")
             for mode in ("nil", "empty", "zero")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def filter_by_code_length(spark: SparkSession, root: str) -> DataFrame:
    """First field of the international matrix: airport code or country name."""
    df = current(spark, root, stem="destatis_int")
    value = trim_java(f(0))
    return (df.select("path", "line_no", value.alias("value"), code_length_kind(f(0)).alias("kind"))
            .filter(F.col("kind").isNotNull()))


def filter_outputs(spark: SparkSession, root: str) -> DataFrame:
    """One record per filled destination cell of the domestic matrix."""
    df = _feed_lines(spark, root, fd.DESTATIS_DOMESTIC)
    outs = [{"col": F.lit(n), "cell": f(pos)} for n, pos in enumerate(fd.DESTATIS_DOMESTIC_FIELDS, start=1)]
    out = fan_out_op(df.select("path", "line_no", "tokens"), outs)
    out = out.filter(fd.matrix_cell_present(F.col("cell")))
    return out.select("path", "line_no", F.col("col").cast("int"), _count(F.col("cell"), " ").alias("value"))


def _places_lines(spark: SparkSession, root: str) -> DataFrame:
    df = current(spark, root, name_regex=r"^places_ref[.]csv$")
    return drop_lines_containing(df, ("iata_code",))


def filter_valid_period(spark: SparkSession, root: str, month: str = "2015-02") -> DataFrame:
    """Places valid through a whole month (strict bounds, empty bounds open)."""
    start, end = fd.as_of_bounds(month)
    df = _places_lines(spark, root).filter(valid_through(f(13), f(14), start, end))
    return df.select("line_no", f(0).alias("iata_code"), f(4).alias("geoname_id"))


def filter_location_kind(spark: SparkSession, root: str) -> DataFrame:
    """Places classed as airports and/or cities by their feature codes."""
    df = _places_lines(spark, root)
    kinds = F.array(F.when(is_airport(f(10), f(11), f(41)), F.lit("airport")),
                    F.when(is_city(f(41)), F.lit("city")))
    return (df.select("line_no", f(0).alias("iata_code"), F.explode(kinds).alias("kind"))
            .filter(F.col("kind").isNotNull()).select("line_no", "kind", "iata_code"))


# ---------------------------------------------------------------- ordered operators


def coalesce_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per file and airport, the last non-empty total of each kind."""
    lines = current(spark, root, stem="anac_2015", path_info=True, tokens=False)
    rows = fd.anac_totals_rows(lines, current=True, stems=("anac_2015",))
    return coalesce_op(rows, ["path", "icao"], ["totdom", "totint", "tottot"]).select(
        "path", "icao", "totdom", "totint", F.col("tottot").cast("double"))


def fill_down(spark: SparkSession, root: str) -> DataFrame:
    """Airline and country of the country-airline tables carried down."""
    df = current(spark, root, stem=fd.BTRE_COUNTRY_AIRLINE.stem)
    df = df.select("path", "line_no", f(0).alias("airline"), f(1).alias("country"))
    return fill_down_op(df, ["airline", "country"]).select("path", "line_no", "airline", "country")


def _anac_flat_sections(spark: SparkSession, root: str) -> DataFrame:
    df = current(spark, root, stem="anac_mensal")
    df = drop_lines_containing(df, fd.ANAC_SECTION_SKIP).withColumn("label", f(1))
    return flatten_op(df, "label")


def flatten_sections(spark: SparkSession, root: str) -> DataFrame:
    """Regular domestic and international rows of the airport outline."""
    df = _anac_flat_sections(spark, root)
    return df.select("path", "line_no", "icao", "regular", "domestic",
                     f(2).alias("arrivals"), f(4).alias("departures"))


def mask_by_context(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals and departures kept only in the columns their section allows."""
    df = _anac_flat_sections(spark, root)
    regular = F.col("regular") == "regular"
    dom, intl = regular & (F.col("domestic") == "dom"), regular & (F.col("domestic") == "int")
    arr, dep = _count(f(2)), _count(f(4))
    return df.select("path", "line_no", F.when(dom, arr).alias("arrdom"), F.when(dom, dep).alias("depdom"),
                     F.when(intl, arr).alias("arrint"), F.when(intl, dep).alias("depint"))


# ---------------------------------------------------------------- cleansing


def strip_markers(spark: SparkSession, root: str) -> DataFrame:
    """Airport names without footnote marks; month labels without revision marks."""
    dhmi = current(spark, root, source="DHMI").select("path", "line_no", strip_markers_fn(f(0)).alias("cleaned"))
    dgca = current(spark, root, source="DGCA").select("path", "line_no",
                                                     strip_revision_marks(f(0)).alias("cleaned"))
    return dhmi.unionByName(dgca)


def null_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder figures of the country-airline tables turned into missing."""
    df = current(spark, root, stem=fd.BTRE_COUNTRY_AIRLINE.stem)
    return df.select("path", "line_no", *[null_sentinels_fn(f(i)).alias(f"f{i}") for i in (3, 5, 8, 10)])


def parse_counts(spark: SparkSession, root: str) -> DataFrame:
    """Passenger totals of the world airport report read as whole numbers."""
    df = current(spark, root, source="ACI")
    return df.select("path", "line_no", f(3).alias("raw"), parse_count(f(3), " ").alias("count"))


def parse_grouped_counts(spark: SparkSession, root: str) -> DataFrame:
    """Totals printed with '.' or ',' grouping read as whole numbers."""
    df = current(spark, root, name_regex=fd.ANAC_FLAT.name_regex)
    return df.select("path", "line_no", *[parse_grouped_count(f(i)).alias(n)
                                          for n, i in (("totdom", 4), ("totint", 5), ("tottot", 6))])


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Money and ratio fields of the sales reports as doubles."""
    df = current(spark, root, stem="segment_sales", separator=fd.SEGMENT_SALES_SEPARATOR)
    return df.select("path", "line_no", *[parse_amount(f(i)).alias(n) for n, i in
                                          (("avg", 5), ("fee", 6), ("fee_percentage", 7), ("total", 8))])


def extract_label_parts(spark: SparkSession, root: str) -> DataFrame:
    """City before the comma (segment rows); code and name of airport headings."""
    t100 = _feed_lines(spark, root, fd.BTS_T100).select(
        "path", "line_no", first_part(remove_literals(f(23), ['"'])).alias("city"),
        F.lit(None).cast("string").alias("icao"), F.lit(None).cast("string").alias("name"))
    anac = current(spark, root, stem="anac_mensal")
    label = f(1)
    is_heading = F.coalesce(label.contains("Aeroporto"), F.lit(False))
    anac = anac.select("path", "line_no", F.lit(None).cast("string").alias("city"),
                       F.when(is_heading, trim_java(label).substr(1, 4)).alias("icao"),
                       F.when(is_heading, trim_java(label.substr(8, 1 << 30))).alias("name"))
    return t100.unionByName(anac)


def row_period(spark: SparkSession, root: str) -> DataFrame:
    """Month bounds of airport movement rows from their year and month fields."""
    df = _feed_lines(spark, root, fd.ACSA)
    start, end = row_period_fn(f(4), f(5))
    return df.select("path", "line_no", start.alias("valid_from"), end.alias("valid_to"))


def _icao_month_rows(spark: SparkSession, root: str) -> DataFrame:
    df = _feed_lines(spark, root, fd.ICAO)
    year = parse_count(f(7)).try_cast("int")
    month = month_number(f(8))
    start, end = month_bounds(year, month)
    return df.select("path", "line_no", f(8).alias("raw"), month.alias("month"),
                     start.alias("valid_from"), end.alias("valid_to"))


def month_name_period(spark: SparkSession, root: str) -> DataFrame:
    """Month bounds of airport statistics rows from a month name and a year."""
    return _icao_month_rows(spark, root).select("path", "line_no", "valid_from", "valid_to")


def month_name_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose month name is not one of the twelve abbreviations."""
    return (_icao_month_rows(spark, root).filter(F.col("month").isNull())
            .select("path", "line_no", F.lit("month").alias("column"), "raw"))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sales dates and airline validity dates read as dates; null on header and summary lines."""
    sales = current(spark, root, stem="segment_sales", separator=fd.SEGMENT_SALES_SEPARATOR)
    sales = sales.select("path", "line_no", F.lit(2).alias("field"), f(2).alias("raw"))
    airlines = current(spark, root, name_regex=r"^airlines_ref[.]csv$")
    airlines = airlines.select("path", "line_no", F.explode(F.array(
        F.struct(F.lit(2).alias("field"), f(2).alias("raw")),
        F.struct(F.lit(3).alias("field"), f(3).alias("raw")))).alias("d")).select("path", "line_no", "d.*")
    both = sales.unionByName(airlines)
    return both.select("path", "line_no", "field", "raw", normalize_date("raw").alias("date"))



# Reference SQL (DuckDB dialect) of ``fill_down`` over the landing tables;
# the tests compare it with the Spark job.
FILL_DOWN_SQL = f"""WITH {CURRENT_LINES_CTE},
sel AS (SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur
        WHERE starts_with(translate(regexp_extract(path, '[^/]*$', 0), ' +', '__'), 'BTRE_International_CountryAirline')),
vals AS (SELECT path, line_no, tokens[1] AS a, tokens[2] AS c FROM sel)
SELECT path, line_no,
  coalesce(last_value(CASE WHEN a <> '' THEN a END IGNORE NULLS) OVER w, first_value(a) OVER w) AS airline,
  coalesce(last_value(CASE WHEN c <> '' THEN c END IGNORE NULLS) OVER w, first_value(c) OVER w) AS country
FROM vals
WINDOW w AS (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

# Reference SQL of some cell jobs above (DuckDB dialect).
_KAC_TOKENS_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur WHERE {SOURCE_SEGMENT_SQL} = 'KAC')"""

PICK_FIELDS_SQL = _KAC_TOKENS_SQL + """
SELECT path, line_no, tokens[4] AS orig_iata, tokens[6] AS dest_iata, tokens[8] AS airline_icao, tokens[11] AS totdom
FROM tok"""


def _sentinel_sql(expr: str) -> str:
    t = java_trim_sql(expr)
    return f"CASE WHEN {t} IN ('', '..', '-', '*****', '0') THEN NULL WHEN {t} = 'Nul' THEN '' ELSE {t} END"


NULL_SENTINELS_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur
        WHERE starts_with(translate(regexp_extract(path, '[^/]*$', 0), ' +', '__'), 'BTRE_International_CountryAirline'))
SELECT path, line_no, {_sentinel_sql('tokens[4]')} AS f3, {_sentinel_sql('tokens[6]')} AS f5,
       {_sentinel_sql('tokens[9]')} AS f8, {_sentinel_sql('tokens[11]')} AS f10
FROM tok"""

PARSE_COUNTS_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur WHERE {SOURCE_SEGMENT_SQL} = 'ACI')
SELECT path, line_no, tokens[4] AS raw, {count_sql('tokens[4]', ' ')} AS count FROM tok"""

STRIP_MARKERS_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {SOURCE_SEGMENT_SQL} AS src, {TOKENS_SQL} AS tokens FROM cur
        WHERE {SOURCE_SEGMENT_SQL} IN ('DHMI', 'DGCA'))
SELECT path, line_no,
       CASE WHEN src = 'DHMI' THEN nullif({java_trim_sql("replace(replace(tokens[1], chr(9), ''), '(*)', '')")}, '')
            ELSE replace(replace({java_trim_sql('tokens[1]')}, '(R)', ''), '(P)', '') END AS cleaned
FROM tok"""

_NAME_SQL = "translate(regexp_extract(path, '[^/]*$', 0), ' +', '__')"

FAN_OUT_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {tokens_sql(',')} AS tokens FROM cur
        WHERE starts_with({_NAME_SQL}, 'T100_SEGMENT_ALL_CARRIER') AND NOT contains(text, 'DEPARTURES'))
""" + "\nUNION ALL\n".join(
    f"SELECT path, line_no, '{metric}' AS metric, CAST({count_sql(f'tokens[{i + 1}]')} AS DOUBLE) AS value FROM tok"
    for metric, i in (("pax", 4), ("movs", 1), ("seats", 3)))

_MX_WORDS = ("ESTADISTICA", "SERVICIO", "CIUDADES", "ORIGEN", "DESTINO", "TOTAL", "T O T A L", "VUELOS")
UNPIVOT_COLUMNS_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur
        WHERE starts_with({_NAME_SQL}, 'mx_citypairs') AND NOT regexp_full_match(text, '{JAVA_WHITESPACE_CLASS}*')
          AND NOT ({" OR ".join(f"contains(text, '{w}')" for w in _MX_WORDS)}))
SELECT path, line_no, CAST(m.pos AS INTEGER) AS pos, m.month, tokens[1] AS origin, tokens[2] AS destination,
       tokens[15 + m.pos] AS value
FROM tok, {MONTHS_SQL} WHERE len(tokens) >= 15 + m.pos"""

COPY_FIELD_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur WHERE starts_with({_NAME_SQL}, 'anac_mensal'))
SELECT path, line_no, tokens[2] AS label_icao, tokens[2] AS label_name, tokens[2] AS label_kind FROM tok"""

SPLIT_FIELD_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur
        WHERE starts_with({_NAME_SQL}, 'BTRE_Domestic_CityPair')),
parts AS (SELECT path, line_no, regexp_split_to_array(tokens[2], ' *- *') AS p FROM tok),
kept AS (SELECT path, line_no, p,
                len(p) - coalesce(nullif(list_position(list_transform(list_reverse(p), lambda x: x <> ''), true), 0) - 1,
                                  len(p)) AS n
         FROM parts)
SELECT path, line_no, CASE WHEN n >= 1 THEN p[1] END AS origin, CASE WHEN n >= 2 THEN p[2] END AS destination
FROM kept"""

DROP_ROWS_MISSING_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, ({TOKENS_SQL})[6] AS value FROM cur WHERE starts_with({_NAME_SQL}, 'mx_airports'))
SELECT path, line_no, 'nil' AS mode, value FROM tok WHERE value IS NOT NULL
UNION ALL SELECT path, line_no, 'empty' AS mode, value FROM tok WHERE value IS NOT NULL AND value <> ''
UNION ALL SELECT path, line_no, 'zero' AS mode, value FROM tok
          WHERE value IS NOT NULL AND coalesce({count_sql('value')} <> 0, TRUE)"""

FILTER_BY_CODE_LENGTH_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {java_trim_sql(f'({TOKENS_SQL})[1]')} AS value FROM cur
        WHERE starts_with({_NAME_SQL}, 'destatis_int'))
SELECT path, line_no, value, CASE WHEN length(value) = 3 THEN 'code' ELSE 'name' END AS kind
FROM tok WHERE value IS NOT NULL AND value <> ''"""

ADD_DEFAULTS_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur WHERE starts_with({_NAME_SQL}, 'mx_citypairs'))
SELECT path, line_no, """ + ", ".join(
    f"CASE WHEN len(tokens) >= {16 + i} THEN tokens[{16 + i}] ELSE '0' END AS m{i + 1:02d}" for i in range(12)
) + " FROM tok"

CONCAT_COLUMNS_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur WHERE {SOURCE_SEGMENT_SQL} = 'ACSA')
SELECT path, line_no, coalesce(tokens[5], '') || '-' || coalesce(tokens[6], '') AS period_text
FROM tok WHERE tokens[1] = 'airport'"""

_ROW_Y, _ROW_M = count_sql("tokens[5]"), count_sql("tokens[6]")
ROW_PERIOD_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur
        WHERE {SOURCE_SEGMENT_SQL} = 'ACSA' AND contains(text, 'airport')),
ym AS (SELECT path, line_no, {_ROW_Y} AS y, {_ROW_M} AS m FROM tok),
d AS (SELECT path, line_no,
             CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 THEN make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), 1)
             END AS valid_from FROM ym)
SELECT path, line_no, valid_from, last_day(valid_from) AS valid_to FROM d"""

SPLIT_NAME_CODE_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, ({TOKENS_SQL})[4] AS v FROM cur WHERE {SOURCE_SEGMENT_SQL} = 'ICAO_DATAPLUS')
SELECT path, line_no,
       nullif({java_trim_sql("translate(v, '()', '')")}, '') AS name,
       nullif({java_trim_sql("replace(regexp_extract(v, '[^(]*$', 0), ')', '')")}, '') AS code
FROM tok"""

PARSE_GROUPED_COUNTS_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur WHERE regexp_matches({_NAME_SQL}, '^anac_[0-9]'))
SELECT path, line_no, """ + ", ".join(
    f"CASE WHEN regexp_full_match({java_trim_sql(f'translate(tokens[{i + 1}], {chr(39)}.,{chr(39)}, {chr(39)}{chr(39)})')}, "
    f"'[0-9]+') THEN TRY_CAST({java_trim_sql(f'translate(tokens[{i + 1}], {chr(39)}.,{chr(39)}, {chr(39)}{chr(39)})')}"
    f" AS BIGINT) END AS {name}"
    for name, i in (("totdom", 4), ("totint", 5), ("tottot", 6))
) + " FROM tok"


def _amount_sql(expr: str) -> str:
    s = java_trim_sql(f"replace(replace({expr}, '$', ''), ',', '')")
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


PARSE_AMOUNTS_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {tokens_sql(chr(9))} AS tokens FROM cur WHERE starts_with({_NAME_SQL}, 'segment_sales'))
SELECT path, line_no, """ + ", ".join(
    f"{_amount_sql(f'tokens[{i + 1}]')} AS {name}" for name, i in (("avg", 5), ("fee", 6), ("fee_percentage", 7),
                                                                    ("total", 8))
) + " FROM tok"

_ICAO_ROWS_SQL = f"""WITH {CURRENT_LINES_CTE},
tok AS (SELECT path, line_no, {TOKENS_SQL} AS tokens FROM cur
        WHERE {SOURCE_SEGMENT_SQL} = 'ICAO_DATAPLUS' AND NOT regexp_full_match(text, '{JAVA_WHITESPACE_CLASS}*')
          AND NOT (contains(text, 'State') OR contains(text, 'Total') OR contains(text, 'Non-scheduled')
                   OR contains(text, 'Not specified')))"""

ROUTE_BY_CATEGORY_SQL = _ICAO_ROWS_SQL + """,
cat AS (SELECT path, line_no, tokens, lower(""" + java_trim_sql("tokens[6]") + """) AS c FROM tok)
SELECT path, line_no, """ + ", ".join(
    f"CASE WHEN c = '{cat}' THEN CAST({count_sql(f'tokens[{i + 1}]')} AS DOUBLE) END AS {name}"
    for name, cat, i in (("depdom", "domestic", 9), ("arrdom", "domestic", 10), ("totdom", "domestic", 11),
                         ("depint", "international", 9), ("arrint", "international", 10),
                         ("totint", "international", 11))
) + " FROM cat"

MONTH_NAME_PERIOD_SQL = _ICAO_ROWS_SQL + f""",
ym AS (SELECT t.path, t.line_no, {count_sql('t.tokens[8]')} AS y, m.pos AS m
       FROM tok t LEFT JOIN {MONTHS_SQL} ON lower({java_trim_sql('t.tokens[9]')}) = m.month),
d AS (SELECT path, line_no, CASE WHEN y BETWEEN 1 AND 9999 AND m IS NOT NULL
                                 THEN make_date(CAST(y AS INTEGER), m, 1) END AS valid_from FROM ym)
SELECT path, line_no, valid_from, last_day(valid_from) AS valid_to FROM d"""
