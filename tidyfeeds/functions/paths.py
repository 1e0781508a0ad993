"""Provenance parsed from landed paths.

A landed path reads ``YYYY/MM/SOURCE/[folder/]YYYY[/MM or /Qn]/file``: the
capture month, the publisher, an optional folder and the validity period.
Five layouts are tried in order, each anchored at the end of the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyfeeds.functions.dates import month_bounds, month_start, quarter_bounds, year_bounds
from tidyfeeds.functions.text import as_col

_CAPTURE = r"([0-9]{4})/([0-9]{2})/([A-Za-z0-9_-]+)/"
_FOLDER = r"([A-Za-z0-9_-]+)/"
_NO_FOLDER = r"()"
_FILE = r"([A-Za-z0-9_. -]+)$"

# The five layouts in the order they are tried.  Every pattern has the same
# seven groups: capture year, capture month, source, folder (empty when the
# layout has none), validity year, month or quarter (empty for a year), file.
LAYOUTS = (
    ("month", _CAPTURE + _NO_FOLDER + r"([0-9]{4})/([0-9]{2})/" + _FILE),
    ("year", _CAPTURE + _NO_FOLDER + r"([0-9]{4})/()" + _FILE),
    ("month", _CAPTURE + _FOLDER + r"([0-9]{4})/([0-9]{2})/" + _FILE),
    ("year", _CAPTURE + _FOLDER + r"([0-9]{4})/()" + _FILE),
    ("quarter", _CAPTURE + _FOLDER + r"([0-9]{4})/Q([0-9])/" + _FILE),
)

# A quarterly extract filed straight under its source (no folder); only the
# feeds that take such files add it after the five layouts.
QUARTER_WITHOUT_FOLDER = ("quarter", _CAPTURE + _NO_FOLDER + r"([0-9]{4})/Q([0-9])/" + _FILE)

# Every layout some feed accepts, the usual five first.
ALL_LAYOUTS = LAYOUTS + (QUARTER_WITHOUT_FOLDER,)

PATH_INFO_FIELDS = (
    "matched", "fullname", "capture_date", "source", "folder",
    "valid_from", "valid_to", "valid_year", "period_unit", "period_n",
)


def layout_index(path: Column | str, layouts=LAYOUTS) -> Column:
    """1-based position of the first layout the path matches; null for none."""
    p = as_col(path)
    layout = F.lit(None).cast("int")
    for i in reversed(range(len(layouts))):
        layout = F.when(p.rlike(layouts[i][1]), F.lit(i + 1)).otherwise(layout)
    return layout


def layout_group(path: Column | str, layout: Column, i: int, layouts=LAYOUTS) -> Column:
    """Group ``i`` of the chosen layout's pattern; null when no layout fits."""
    pattern = F.element_at(F.array(*[F.lit(regex) for _, regex in layouts]), layout)
    # The pattern is a column here, which the SQL function accepts.
    return F.when(layout.isNotNull(), F.call_function("regexp_extract", as_col(path), pattern, F.lit(i)))


LAYOUT_GROUPS = 7


def fields_from_groups(layout: Column, groups: list[Column], layouts=LAYOUTS) -> dict[str, Column]:
    """Provenance fields from the layout and its seven groups."""
    unit = F.element_at(F.array(*[F.lit(u) for u, _ in layouts]), layout)
    year = groups[5].try_cast("int")
    n = groups[6].try_cast("int")
    m_start, m_end = month_bounds(year, n)
    q_start, q_end = quarter_bounds(year, n)
    y_start, y_end = year_bounds(year)
    return {
        "matched": layout.isNotNull(),
        "fullname": groups[0],
        "capture_date": month_start(groups[1].try_cast("int"), groups[2].try_cast("int")),
        "source": groups[3],
        "folder": F.nullif(groups[4], F.lit("")),
        "valid_from": F.when(unit == "month", m_start).when(unit == "quarter", q_start)
        .when(unit == "year", y_start),
        "valid_to": F.when(unit == "month", m_end).when(unit == "quarter", q_end)
        .when(unit == "year", y_end),
        "valid_year": year,
        "period_unit": unit,
        "period_n": n,
    }


def path_fields(path: Column | str, layout: Column, layouts=LAYOUTS) -> dict[str, Column]:
    """Provenance fields of a path given its ``layout_index``, as expressions."""
    groups = [layout_group(path, layout, i, layouts) for i in range(LAYOUT_GROUPS)]
    return fields_from_groups(layout, groups, layouts)


def path_info(path: Column | str, layouts=LAYOUTS) -> Column:
    """A struct of provenance fields; ``matched`` is false when no layout fits."""
    fields = path_fields(path, layout_index(path, layouts), layouts)
    return F.struct(*[fields[name].alias(name) for name in PATH_INFO_FIELDS])


def file_name(path: Column | str) -> Column:
    """The last segment of a path."""
    return F.substring_index(as_col(path), "/", -1)


def normalized_file_name(path: Column | str) -> Column:
    """File name with spaces and '+' turned into '_', for stem matching."""
    return F.translate(file_name(path), " +", "__")


def name_starts_with(path: Column | str, stem: str | Column) -> Column:
    stem_col = F.lit(stem) if isinstance(stem, str) else stem
    return normalized_file_name(path).startswith(stem_col)


def source_segment(path: Column | str) -> Column:
    """The SOURCE segment of a ``YYYY/MM/SOURCE/...`` path; null otherwise.

    A mark and ``//`` may stand before the path (see ``marked_path``).
    """
    return F.nullif(
        F.regexp_extract(as_col(path), r"^(?:[^/]*//)?[0-9]{4}/[0-9]{2}/([^/]+)/", 1), F.lit("")
    )


def marked_path(mark: Column, path: Column | str) -> Column:
    """A path that tells files apart that were landed under the same one.

    Its provenance and file name are those of ``path``.
    """
    return F.concat(mark, F.lit("//"), as_col(path))


def extension(path: Column | str) -> Column:
    """Text after the last dot of the file name (case kept); '' when none."""
    name = file_name(path)
    return F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(F.lit(""))
