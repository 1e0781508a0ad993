"""The publisher feeds: each is a spec of operator parameters.

Every feed reads the current lines of its publisher's files (latest delivery
of each path, repeated lines once), drops noise lines, splits fields and
ends in the 52-column fact table, unless it names another output.  Field
positions are 0-based.  Period and capture month come from the path unless a
feed takes them from the row.

Functions named ``feed_*`` take the raw ``report_lines`` DataFrame (plus the
feed's parameters) and return the feed's rows; ``FEEDS`` maps the spec names
used in the feed manifest to the same conversions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeeds.functions.dates import MONTHS, month_bounds, month_number, row_period
from tidyfeeds.functions.paths import ALL_LAYOUTS, LAYOUTS
from tidyfeeds.functions.numbers import parse_amount, parse_count, parse_decimal, parse_grouped_count
from tidyfeeds.functions.text import (
    first_part,
    is_blank,
    null_sentinels,
    remove_literals,
    split_once,
    strip_markers,
    strip_revision_marks,
    trim_java,
)
from tidyfeeds.operators.filters import drop_where
from tidyfeeds.operators.ordered import coalesce_by_key, fill_down, flatten_sections
from tidyfeeds.operators.reshape import (
    field,
    route_by_category,
    split_field,
    split_name_code,
    unpivot_columns,
)
from tidyfeeds.plans.spec import FeedSpec, prepare_lines, run_feed


def f(i: int) -> Column:
    return field(i)


def count(i: int, thousands: str | None = None) -> Column:
    return parse_count(f(i), thousands).cast("double")


def zero_to_null(c: Column) -> Column:
    return F.when(c != 0, c)


def text_blank(c: Column) -> Column:
    return c.isNull() | is_blank(c)


# ---------------------------------------------------------------- airports

ACI = FeedSpec(
    name="aci",
    source="ACI",
    skip_words=("CODE", "COUNTRY"),
    skip_blank=True,
    constants={"paxtype": "airport", "paxsource": "ACI", "metric": "pax"},
    fields=lambda: {
        "origin_airport_iata": trim_java(f(2)),
        "origin_city_name": trim_java(split_once(f(1), ", ")[0]),
        "origin_country_iata": trim_java(split_once(f(1), ", ")[1]),
        "tottot": count(3, " "),
    },
)

_ACSA_MEASURES = ("arrdom", "arrint", "arrtot", "depdom", "depint", "deptot", "tottot")

ACSA = FeedSpec(
    name="acsa",
    source="ACSA",
    keep_words=("airport",),
    constants={"paxsource": "ACSA"},
    fields=lambda: {
        "paxtype": f(0),
        "origin_airport_iata": trim_java(f(1)),
        "origin_airport_icao": trim_java(f(2)),
        "origin_airport_name": trim_java(f(3)),
        **dict(zip(("valid_from", "valid_to"), row_period(f(4), f(5)))),
        **{m: zero_to_null(count(6 + i)) for i, m in enumerate(_ACSA_MEASURES)},
    },
)


def albatross_year_offset(year: int) -> int:
    """Position of a year's total: the tables list 2013 first, four fields a year."""
    return 10 + 4 * (2013 - year)


ALBATROSS_YEARS = tuple(range(2013, 2006, -1))

ALBATROSS = FeedSpec(
    name="albatross_years",
    source="Albatross",
    separator="^",
    skip_words=("Total", "Other"),
    fields=lambda: {
        "origin_airport_iata": f(1),
        "origin_airport_icao": f(2),
        "origin_airport_name": f(3),
    },
    outputs=lambda: [
        {
            "valid_year": F.lit(y),
            "valid_from": F.make_date(F.lit(y), F.lit(1), F.lit(1)),
            "valid_to": F.make_date(F.lit(y), F.lit(12), F.lit(31)),
            "tottot": count(albatross_year_offset(y)),
            "totdom": count(albatross_year_offset(y) + 1),
            "totint": count(albatross_year_offset(y) + 2),
        }
        for y in ALBATROSS_YEARS
    ],
    keys=("valid_year",),
)

ANAC_FLAT = FeedSpec(
    name="anac_flat",
    name_regex=r"^anac_[0-9]",
    skip_words=("Dependência", "Superintendência", "INFRAERO", "Domest", "Total"),
    constants={"paxtype": "airport", "paxsource": "ANAC"},
    fields=lambda: {
        "origin_airport_icao": trim_java(split_once(f(0), " - ")[0]),
        "origin_airport_name": trim_java(split_once(f(0), " - ")[1]),
        "totdom": parse_grouped_count(f(4)).cast("double"),
        "totint": parse_grouped_count(f(5)).cast("double"),
        "tottot": parse_grouped_count(f(6)).cast("double"),
    },
)

# Line noise of the outlined monthly airport sheets.
ANAC_SECTION_SKIP = ("Discriminação", "INFRAERO", "Movimento", "CABOTAGEM", "SUPERINTENDÊNCIA", "REGIONAL")


def anac_section_rows(lines: DataFrame, stem: str = "anac_mensal", label: int = 1,
                      keep_all: bool = False, current: bool = False, require_layout: bool = True) -> DataFrame:
    """Current lines of outlined sheets with their section classes carried down."""
    spec = FeedSpec(name="anac_sections", stem=stem, skip_words=ANAC_SECTION_SKIP, require_layout=require_layout,
                    fields=lambda: {"label": f(label)})
    df = prepare_lines(spec, lines, current)
    return flatten_sections(df, "label", keep_all=keep_all)


def feed_anac_sections(lines: DataFrame, current: bool = False) -> DataFrame:
    """One domestic and one international regular-traffic row per airport."""
    df = anac_section_rows(lines, current=current)
    arrivals, departures = count(2), count(4)
    dom = F.col("domestic") == "dom"
    intl = F.col("domestic") == "int"
    df = df.filter(arrivals.isNotNull() | departures.isNotNull())
    return run_feed(
        FeedSpec(
            name="anac_sections",
            constants={"paxtype": "airport", "paxsource": "ANAC_2"},
            fields=None,
            outputs=lambda: [{
                "origin_airport_icao": F.col("icao"),
                "origin_airport_name": F.col("airport_name"),
                "arrdom": F.when(dom, arrivals),
                "depdom": F.when(dom, departures),
                "arrint": F.when(intl, arrivals),
                "depint": F.when(intl, departures),
            }],
        ),
        df,
        prepared=True,
    )


ANAC_TOTALS_COLUMNS = ("fullname", "type", "icao", "iata", "name", "totdom", "totint", "tottot")


def anac_totals_rows(lines: DataFrame, current: bool = False, stems: tuple[str, ...] = ("anac_mensal", "anac_2015")
                     ) -> DataFrame:
    """Per-line totals of both outline layouts, before merging per airport.

    The 2014 layout has its label in field 1 and the total in field 6; the
    2015 layout is one field further left and also drops lines whose label
    names the regulator.
    """
    parts = []
    layouts = (("anac_mensal", 1, 6, ()), ("anac_2015", 0, 5, ("ANAC",)))
    for stem, label, total, drop_contains in layouts:
        if stem not in stems:
            continue
        df = anac_section_rows(lines, stem, label, current=current, require_layout=False)
        label_text = trim_java("label")
        dropped = label_text == "NACIONAL"
        for word in drop_contains:
            dropped = dropped | label_text.contains(word)
        df = drop_where(df, dropped)
        value = count(total, ",")
        parts.append(df.select(
            "path", "line_no", "fullname",
            F.col("icao"), F.col("airport_name").alias("name"),
            F.when(F.col("domestic") == "dom", value).alias("totdom"),
            F.when(F.col("domestic") == "int", value).alias("totint"),
            F.lit(None).cast("double").alias("tottot"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def feed_anac_totals(lines: DataFrame, current: bool = False) -> DataFrame:
    """Seven text columns per airport: the last non-empty value of each."""
    rows = anac_totals_rows(lines, current)
    merged = coalesce_by_key(rows, ["fullname", "icao"], ["name", "totdom", "totint", "tottot"])
    return merged.select(
        "fullname", F.lit("airport").alias("type"), "icao", F.lit("").alias("iata"),
        "name", "totdom", "totint", F.col("tottot").cast("double"),
    )


# ---------------------------------------------------------------- Australia

BTRE_DOMESTIC = FeedSpec(
    name="btre_domestic",
    stem="BTRE_Domestic_CityPair",
    skip_words=("Passenger", "City-Pair"),
    skip_blank=True,
    stop_words=("Total domestic network",),
    constants={"paxtype": "citypair", "paxsource": "BTRE"},
    fields=lambda: {
        **{k: trim_java(v) for k, v in split_field(f(1), ["origin_city_name", "destination_city_name"],
                                                   " *- *").items()},
        "tottot": count(3, " "),
    },
)

BTRE_AIRPORT_PAIRS = FeedSpec(
    name="btre_airport_pairs",
    stem="BTRE_International_AirportPair",
    skip_words=("TABLE", "Passengers", "Freight", "Foreign", "Inbound", "Outbound", "Total", "ALL SERVICES"),
    skip_blank=True,
    stop_words=("explanatory notes",),
    constants={"paxtype": "citypair", "paxsource": "BTRE", "segment": False},
    fields=lambda: {
        "origin_airport_name": f(0),
        "destination_airport_name": f(1),
        "arrint": count(6, " "),
        "depint": count(7, " "),
        "totint": count(8, " "),
    },
    fill_down=("destination_airport_name",),
)


def _sentinel_count(i: int) -> Column:
    return parse_count(null_sentinels(f(i)), " ").cast("double")


def _sentinel_ratio(i: int) -> Column:
    return parse_decimal(null_sentinels(f(i)), " ")


BTRE_COUNTRY_AIRLINE = FeedSpec(
    name="btre_country_airline",
    stem="BTRE_International_CountryAirline",
    skip_words=("TABLE", "Scheduled", "Inbound", "Outbound", "TOTAL", "Please", "Carried", "ALL SERVICES"),
    skip_blank=True,
    stop_words=("In addition to the above",),
    constants={"paxtype": "countrypairairline", "paxsource": "BTRE", "segment": True,
               "origin_country_name": "Australia"},
    fields=lambda: {
        "airline_name": null_sentinels(f(0)),
        "destination_country_name": null_sentinels(f(1)),
    },
    fill_down=("airline_name", "destination_country_name"),
    outputs=lambda: [
        {"metric": F.lit("pax"), "arrint": _sentinel_count(3), "depint": _sentinel_count(8)},
        {"metric": F.lit("slf"), "arrint": _sentinel_ratio(5), "depint": _sentinel_ratio(10)},
    ],
)

# ---------------------------------------------------------------- United States

BTS_T100 = FeedSpec(
    name="bts_t100",
    stem="T100_SEGMENT_ALL_CARRIER",
    separator=",",
    skip_words=("DEPARTURES",),
    constants={"paxtype": "citypairairline", "paxsource": "BTS", "segment": True},
    fields=lambda: {
        **dict(zip(("valid_from", "valid_to"), row_period(f(44), f(46)))),
        "airline_iata": f(10),
        "airline_name": f(12),
        "origin_city_iata": f(22),
        "origin_city_name": first_part(f(23)),
        "origin_country_iata": f(27),
        "origin_country_name": f(28),
        "destination_city_iata": f(32),
        "destination_city_name": first_part(f(33)),
        "destination_country_iata": f(38),
        "destination_country_name": f(39),
    },
    outputs=lambda: [
        {"metric": F.lit("pax"), "tottot": count(4)},
        {"metric": F.lit("movs"), "tottot": count(1)},
        {"metric": F.lit("seats"), "tottot": count(3)},
    ],
)


def _unquoted(i: int) -> Column:
    return remove_literals(f(i), ['"'])


# Itinerary extracts are filed as YYYY/MM/DB1B/YYYY/Qn/file, a quarter with no
# folder, so this feed also accepts that layout.
BTS_DB1B = FeedSpec(
    name="bts_db1b",
    stem="db1b_market",
    layouts=ALL_LAYOUTS,
    separator=",",
    skip_words=("ItinID",),
    constants={"paxtype": "airportpair", "paxsource": "DB1B", "segment": False},
    fields=lambda: {
        "origin_airport_iata": _unquoted(8),
        "origin_country_iata": _unquoted(9),
        "destination_airport_iata": _unquoted(17),
        "destination_country_iata": _unquoted(18),
        "deptot": parse_decimal(_unquoted(33)),
    },
)

# ---------------------------------------------------------------- Latin America


def strict_int(c: Column) -> Column:
    t = trim_java(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def path_year_month_bounds(month: Column) -> tuple[Column, Column]:
    """Bounds of a month number within the path's validity year."""
    return month_bounds(F.col("valid_year"), month)


CLAC = FeedSpec(
    name="clac",
    source="CLAC",
    skip_words=("CIUDAD-DESTINO",),
    constants={"paxtype": "citypair", "paxsource": "CLAC", "segment": False},
    fields=lambda: {
        "origin_country_name": trim_java(f(0)),
        "airline_name": trim_java(f(1)),
        "origin_city_name": trim_java(f(2)),
        "destination_city_name": trim_java(f(3)),
        "deptot": count(4),
        "arrtot": count(5),
        **dict(zip(("valid_from", "valid_to"), path_year_month_bounds(strict_int(f(8))))),
    },
)

MX_MONTH_FIELDS = tuple((MONTHS[i], 15 + i) for i in range(12))
MX_AIRPORT_MONTH_FIELDS = tuple((MONTHS[i], 5 + i) for i in range(12))


def _unpivot_months(columns) -> Callable[[DataFrame], DataFrame]:
    def step(df: DataFrame) -> DataFrame:
        out = unpivot_columns(df, columns, name_col="_month", value_col="_value", pos_col="pos")
        start, end = path_year_month_bounds(month_number(F.col("_month")))
        return out.withColumns({"valid_from": start, "valid_to": end})
    return step


MX_CITY_PAIRS = FeedSpec(
    name="mx_city_pairs",
    stem="mx_citypairs",
    skip_blank=True,
    skip_words=("ESTADISTICA", "SERVICIO", "CIUDADES", "ORIGEN", "DESTINO", "TOTAL", "T O T A L", "VUELOS"),
    constants={"paxtype": "citypair", "paxsource": "MX"},
    fields=lambda: {"origin_city_name": trim_java(f(0)), "destination_city_name": trim_java(f(1))},
    unpivot=_unpivot_months(MX_MONTH_FIELDS),
    transform=lambda: {"tottot": parse_count(F.col("_value")).cast("double")},
    drop_rows=lambda: (F.col("tottot").isNull() | (F.col("tottot") == 0)
                       | text_blank(F.col("origin_city_name")) | text_blank(F.col("destination_city_name"))),
    keys=("pos",),
)


def _mx_airports_pass(name: str, measure: str, other_word: str) -> FeedSpec:
    return FeedSpec(
        name=f"mx_airports_{name}",
        stem="mx_airports",
        skip_blank=True,
        skip_words=(other_word, "FLIGHTS", "CARGO", "YEAR"),
        constants={"paxtype": "airport", "paxsource": "MX", "pass": name},
        fields=lambda: {"origin_airport_name": f(4)},
        unpivot=_unpivot_months(MX_AIRPORT_MONTH_FIELDS),
        transform=lambda: {measure: parse_count(F.col("_value")).cast("double")},
        drop_rows=lambda: F.col(measure).isNull() | (F.col(measure) == 0),
        keys=("pos", "pass"),
    )


MX_AIRPORTS_DOMESTIC = _mx_airports_pass("domestic", "totdom", "INTERNATIONAL")
MX_AIRPORTS_INTERNATIONAL = _mx_airports_pass("international", "totint", "DOMESTIC")


def feed_mx_airports(lines: DataFrame, current: bool = False) -> DataFrame:
    """Both passes (domestic and international) over the monthly airport sheets."""
    return (run_feed(MX_AIRPORTS_DOMESTIC, lines, current)
            .unionByName(run_feed(MX_AIRPORTS_INTERNATIONAL, lines, current)))


# ---------------------------------------------------------------- Germany

# The 27 destination airports of the matrices, in column order.
DESTATIS_AIRPORTS = (
    "Berlin-Schönefeld", "Berlin-Tegel", "Bremen", "Dortmund", "Dresden", "Düsseldorf",
    "Erfurt-Weimar", "Frankfurt/Main", "Friedrichshafen", "Hahn", "Hamburg", "Hannover",
    "Karlsruhe/Baden-Baden", "Köln/Bonn", "Leipzig/Halle", "Lübeck", "Memmingen", "München",
    "Münster/Osnabrück", "Niederrhein", "Nürnberg", "Paderborn/Lippstadt", "Rostock-Laage",
    "Saarbrücken", "Stuttgart", "Sylt-Westerland", "Zweibrücken",
)
# Field positions of those columns: the sheets leave spacer columns between groups.
DESTATIS_DOMESTIC_FIELDS = (*range(3, 7), *range(9, 17), *range(19, 27), *range(29, 36))
DESTATIS_INTERNATIONAL_FIELDS = (*range(2, 7), *range(9, 16), *range(18, 25), *range(27, 35))

DESTATIS_SKIP = ("Gewerblicher", "Passagier", "Verkehr", "Luftverkehr", "Streckenzielflughafen", "von",
                 "Streckenherkunfts-", "flughäfen", "Anzahl", "Deutschland insgesamt",
                 "Hauptverkehrsflughäfen", "Sonstige")
DESTATIS_INTERNATIONAL_SKIP = DESTATIS_SKIP + ("insgesamt", "Europa", "(EU)", "(nicht EU)", "Amerika",
                                               "Afrika", "USA", "Asien")


def matrix_cell_present(c: Column) -> Column:
    t = trim_java(c)
    return t.isNotNull() & (t != "") & (t != "-")


def destatis_outputs(positions) -> list[dict]:
    """One output per matrix column: its number, airport and raw cell."""
    return [
        {"col": F.lit(n), "destination_airport_name": F.lit(DESTATIS_AIRPORTS[n - 1]), "_cell": f(pos)}
        for n, pos in enumerate(positions, start=1)
    ]


def destatis_measure(measure: str) -> Callable[[], dict]:
    return lambda: {measure: parse_count(F.col("_cell"), " ").cast("double")}


def destatis_keep() -> Column:
    return matrix_cell_present(F.col("_cell"))


DESTATIS_DOMESTIC = FeedSpec(
    name="destatis_domestic",
    stem="destatis_dom",
    skip_blank=True,
    skip_words=DESTATIS_SKIP,
    constants={"paxtype": "airportpair", "paxsource": "Destatis", "segment": False},
    fields=lambda: {"origin_airport_name": trim_java(f(0))},
    outputs=lambda: destatis_outputs(DESTATIS_DOMESTIC_FIELDS),
    after_outputs=destatis_measure("totdom"),
    keep_output=destatis_keep,
    keys=("col",),
)


def destatis_international(arrival: bool, countries: bool) -> FeedSpec:
    """International matrix rows: airport codes (3 characters) or country names."""
    origin = "origin_country_name" if countries else "origin_airport_iata"
    kind_ok = (lambda n: (n != 0) & (n != 3)) if countries else (lambda n: n == 3)
    return FeedSpec(
        name=f"destatis_{'countries' if countries else 'airports'}_{'arr' if arrival else 'dep'}",
        stem="destatis_int",
        skip_blank=True,
        skip_words=DESTATIS_INTERNATIONAL_SKIP,
        constants={"paxtype": "airportpair", "paxsource": "Destatis"},
        fields=lambda: {origin: trim_java(f(0))},
        drop_rows=lambda: ~F.coalesce(kind_ok(F.char_length(F.col(origin))), F.lit(False)),
        outputs=lambda: destatis_outputs(DESTATIS_INTERNATIONAL_FIELDS),
        after_outputs=destatis_measure("arrtot" if arrival else "deptot"),
        keep_output=destatis_keep,
        keys=("col",),
    )


# ---------------------------------------------------------------- other publishers


def feed_dgca(lines: DataFrame, year: int | None = None, current: bool = False) -> DataFrame:
    """Monthly airline passengers; ``year`` defaults to the path's validity year."""
    spec = FeedSpec(name="dgca", stem="dgca_airlines", require_layout=False,
                    keep_words=tuple(m.upper() for m in MONTHS))
    df = prepare_lines(spec, lines, current)
    return df.select(
        "fullname", "line_no",
        F.lit("airline").alias("type"),
        (F.lit(year) if year is not None else F.col("valid_year")).cast("int").alias("year"),
        F.lit(None).cast("string").alias("iata"),
        F.lit(None).cast("string").alias("icao"),
        strip_revision_marks(f(0)).alias("month"),
        count(4, ",").alias("pax"),
    )


DHMI = FeedSpec(
    name="dhmi",
    source="DHMI",
    skip_words=("YILI", "TÜM UÇAK TRAFİĞİ", "YILI OCAK AYI", "Havalimanları", "İç Hat", "Dış Hat", "Toplam",
                "Kesin Olmayan", "Hava Alanları", "Havaalanları", "Gelen-Giden", "Passenger Traffic",
                "Yolcu Trafiği"),
    stop_words=("DHMİ TOPLAMI",),
    constants={"paxtype": "airport", "paxsource": "DHMI"},
    fields=lambda: {
        "origin_airport_name": strip_markers(f(0)),
        "totdom": count(4),
        "totint": count(5),
        "tottot": count(6),
    },
    drop_rows=lambda: F.col("origin_airport_name").isNull(),
)


def icao_fields() -> dict[str, Column]:
    name, code = split_name_code(f(3))
    start, end = month_bounds(parse_count(f(7)).try_cast("int"), month_number(f(8)))
    routed = route_by_category(f(5), count(9), count(10), count(11))
    return {"origin_airport_name": name, "origin_airport_iata": code,
            "valid_from": start, "valid_to": end, **routed}


ICAO = FeedSpec(
    name="icao",
    source="ICAO_DATAPLUS",
    skip_blank=True,
    skip_words=("State", "Total", "Non-scheduled", "Not specified"),
    constants={"paxtype": "airport", "paxsource": "ICAO_DATAPLUS"},
    fields=icao_fields,
)

INDONESIA = FeedSpec(
    name="indonesia",
    source="INDONESIA",
    separator="^",
    constants={"paxsource": "INDONESIA"},
    fields=lambda: {"paxtype": f(0), "origin_airport_iata": f(3), "tottot": count(4, ".")},
)


def _kac_leg(direction: str, value_field: int, swapped: bool) -> dict[str, Column]:
    o, d = (5, 3) if swapped else (3, 5)
    value = count(value_field, ",")
    return {
        "dir": F.lit(direction),
        "origin_airport_iata": F.col(f"_e{o}"),
        "origin_airport_name": F.col(f"_e{o + 1}"),
        "destination_airport_iata": F.col(f"_e{d}"),
        "destination_airport_name": F.col(f"_e{d + 1}"),
        "tottot": value,
        "_keep": value.isNotNull(),
    }


KAC = FeedSpec(
    name="kac",
    source="KAC",
    separator="^",
    skip_words=("total",),
    constants={"paxtype": "airportpairairline", "paxsource": "KAC"},
    fields=lambda: {**{f"_e{i}": f(i) for i in range(3, 7)}, "airline_icao": f(7)},
    fill_down=tuple(f"_e{i}" for i in range(3, 7)),
    outputs=lambda: [
        _kac_leg("arrdom", 8, swapped=False),
        _kac_leg("depdom", 9, swapped=True),
        _kac_leg("arrint", 11, swapped=True),
        _kac_leg("depint", 12, swapped=False),
    ],
    keys=("dir",),
)

# ---------------------------------------------------------------- sales reports

# Summary lines and the header line of the sales reports.
SEGMENT_SALES_SKIP = ("Average", "Total", "Route")
# Sales reports are tab separated wherever they are filed.
SEGMENT_SALES_SEPARATOR = "\t"

SEGMENT_SALES_COLUMNS = ("path", "line_no", "region", "origin", "destination", "date", "pax", "tkt",
                         "avg", "fee", "fee_percentage", "total")


def feed_segment_sales(lines: DataFrame, current: bool = False) -> DataFrame:
    """Daily route sales: region filled down, route split, typed columns."""
    from tidyfeeds.functions.dates import normalize_date

    spec = FeedSpec(
        name="segment_sales",
        stem="segment_sales",
        use_path_info=False,
        require_layout=False,
        separator=SEGMENT_SALES_SEPARATOR,
        skip_words=SEGMENT_SALES_SKIP,
        fields=lambda: {"region": f(0)},
        fill_down=("region",),
        facts=False,
    )
    df = run_feed(spec, lines, current)
    route = split_field(f(1), ["origin", "destination"], "-")
    return df.select(
        "path", "line_no", "region", route["origin"].alias("origin"), route["destination"].alias("destination"),
        normalize_date(f(2)).alias("date"),
        parse_count(f(3), ",").alias("pax"), parse_count(f(4), ",").alias("tkt"),
        parse_amount(f(5)).alias("avg"), parse_amount(f(6)).alias("fee"),
        parse_amount(f(7)).alias("fee_percentage"), parse_amount(f(8)).alias("total"),
    )


# ---------------------------------------------------------------- slices and dimensions


def feed_albatross_slice(lines: DataFrame, year: int = 2013, current: bool = False) -> DataFrame:
    """Ten fixed text fields plus one year's total, domestic, international and other."""
    if not 2007 <= year <= 2013:
        raise ValueError(f"year must be within 2007-2013, got {year}")
    spec = FeedSpec(name="albatross_slice", source="Albatross", separator="^", require_layout=False)
    df = prepare_lines(spec, lines, current)
    base = albatross_year_offset(year)
    return df.select(
        "fullname", "line_no", *[f(i).alias(f"f{i}") for i in range(10)],
        *[f(base + k).alias(n) for k, n in enumerate(("total", "dom", "int", "other"))],
    )


PLACE_FIELDS = (("iata_code", 0), ("icao_code", 1), ("faa_code", 2), ("geoname_id", 4), ("asciiname", 7),
                ("latitude", 8), ("longitude", 9), ("country_code", 16), ("timezone", 31),
                ("gmt_offset", 32), ("dst_offset", 33), ("page_rank", 12), ("fclass", 10), ("fcode", 11),
                ("location_type", 41))


def _ref_lines(lines: DataFrame, file: str, skip: tuple[str, ...] = (), current: bool = False) -> DataFrame:
    spec = FeedSpec(name=file, name_regex=rf"^{file.replace('.', '[.]')}$", separator="^",
                    skip_words=skip, require_layout=False)
    return prepare_lines(spec, lines, current)


def as_of_bounds(as_of: str | None) -> tuple[Column, Column]:
    """A month given as 'YYYY-MM' (or a date in it); None means the file's own month."""
    if as_of is None:
        return F.col("valid_from"), F.last_day(F.col("valid_from"))
    start = F.trunc(F.lit(as_of if len(as_of) > 7 else f"{as_of}-01").cast("date"), "month")
    return start, F.last_day(start)


def places_valid(lines: DataFrame, as_of: str | None = None, current: bool = False) -> DataFrame:
    from tidyfeeds.operators.filters import valid_through

    df = _ref_lines(lines, "places_ref.csv", ("iata_code",), current)
    start, end = as_of_bounds(as_of)
    return df.filter(valid_through(f(13), f(14), start, end))


def _places(df: DataFrame) -> DataFrame:
    return df.select("line_no", *[f(i).alias(n) for n, i in PLACE_FIELDS])


def dim_airports(lines: DataFrame, as_of: str | None = None, current: bool = False) -> DataFrame:
    """Airports valid through the month ``as_of``: 15 text columns."""
    from tidyfeeds.operators.filters import is_airport

    df = places_valid(lines, as_of, current)
    return _places(df.filter(is_airport(f(10), f(11), f(41))))


def dim_cities(lines: DataFrame, as_of: str | None = None, current: bool = False) -> DataFrame:
    """Cities (location type C) valid through the month ``as_of``."""
    from tidyfeeds.operators.filters import is_city

    df = places_valid(lines, as_of, current)
    return _places(df.filter(is_city(f(41))))


def dim_airlines(lines: DataFrame, as_of: str | None = None, current: bool = False) -> DataFrame:
    """Codes and names of airlines valid through the month ``as_of``."""
    from tidyfeeds.operators.filters import valid_through

    df = _ref_lines(lines, "airlines_ref.csv", ("3char_code",), current)
    start, end = as_of_bounds(as_of)
    df = df.filter(valid_through(f(2), f(3), start, end))
    return df.select("line_no", f(5).alias("iata_code"), f(4).alias("icao_code"), f(6).alias("num_code"),
                     f(7).alias("name"))


def dim_countries(lines: DataFrame, current: bool = False) -> DataFrame:
    """The four country fields of every line, header included."""
    df = _ref_lines(lines, "countries_ref.csv", current=current)
    names = ("country_code", "country_name", "continent_code", "continent_name")
    return df.select("line_no", *[f(i).alias(n) for i, n in enumerate(names)])


# ---------------------------------------------------------------- registry


def _spec_feed(spec: FeedSpec) -> Callable[..., DataFrame]:
    def convert(lines: DataFrame, current: bool = False) -> DataFrame:
        return run_feed(spec, lines, current)
    convert.__doc__ = f"Run the {spec.name} spec over report lines."
    return convert


# Conversions by the spec names of the feed manifest.  Each takes the raw
# line table and returns fact rows (the 52 columns, extra keys first and
# line_no last) or, for a few, the feed's own columns.
FEEDS: dict[str, Callable[..., DataFrame]] = {
    "aci": _spec_feed(ACI),
    "acsa": _spec_feed(ACSA),
    "albatross_years": _spec_feed(ALBATROSS),
    "anac_flat": _spec_feed(ANAC_FLAT),
    "anac_sections": feed_anac_sections,
    "anac_totals_2015": feed_anac_totals,
    "btre_domestic": _spec_feed(BTRE_DOMESTIC),
    "btre_airport_pairs": _spec_feed(BTRE_AIRPORT_PAIRS),
    "btre_country_airline": _spec_feed(BTRE_COUNTRY_AIRLINE),
    "bts_t100": _spec_feed(BTS_T100),
    "bts_db1b": _spec_feed(BTS_DB1B),
    "clac": _spec_feed(CLAC),
    "destatis_domestic": _spec_feed(DESTATIS_DOMESTIC),
    "destatis_airports_dep": _spec_feed(destatis_international(arrival=False, countries=False)),
    "destatis_airports_arr": _spec_feed(destatis_international(arrival=True, countries=False)),
    "destatis_countries_dep": _spec_feed(destatis_international(arrival=False, countries=True)),
    "destatis_countries_arr": _spec_feed(destatis_international(arrival=True, countries=True)),
    "dgca": feed_dgca,
    "dhmi": _spec_feed(DHMI),
    "icao": _spec_feed(ICAO),
    "indonesia": _spec_feed(INDONESIA),
    "kac": _spec_feed(KAC),
    "mx_city_pairs_nac": _spec_feed(MX_CITY_PAIRS),
    "mx_city_pairs_int": _spec_feed(MX_CITY_PAIRS),
    "mx_airports": feed_mx_airports,
    "segment_sales": feed_segment_sales,
}



def path_layouts(spec: str) -> tuple:
    """The path layouts that the files of a conversion may have."""
    return BTS_DB1B.layouts if spec == "bts_db1b" else LAYOUTS


# Feeds whose rows are fact rows (the others return their own columns).
FACT_FEEDS = tuple(k for k in FEEDS if k not in ("anac_totals_2015", "dgca", "segment_sales"))
