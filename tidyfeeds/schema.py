"""The canonical traffic fact table.

Every publisher feed ends in these 52 columns: who reported (type, source,
file), when (capture month and validity period), where from and where to
(airport, city and country, each with id, name and IATA/ICAO/FAA codes),
which airline, which metric, and nine measures: departures, arrivals and
totals, each split into domestic, international and total.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

_PLACE_PARTS = ("id", "name", "iata", "icao", "faa")


def _fact_fields() -> list[tuple[str, DataType]]:
    fields: list[tuple[str, DataType]] = [
        ("paxtype", StringType()),
        ("paxsource", StringType()),
        ("fullname", StringType()),
        ("capture_date", DateType()),
        ("valid_from", DateType()),
        ("valid_to", DateType()),
    ]
    for end in ("origin", "destination"):
        for level in ("airport", "city", "country"):
            fields += [(f"{end}_{level}_{p}", StringType()) for p in _PLACE_PARTS]
    fields += [(f"airline_{p}", StringType()) for p in _PLACE_PARTS]
    fields += [("metric", StringType()), ("segment", BooleanType())]
    fields += [
        (f"{direction}{scope}", DoubleType())
        for direction in ("dep", "arr", "tot")
        for scope in ("dom", "int", "tot")
    ]
    return fields


FACT_FIELDS = _fact_fields()
FACT_COLUMNS = [name for name, _ in FACT_FIELDS]
FACT_TYPES = dict(FACT_FIELDS)
FACT_SCHEMA = StructType([StructField(n, t, True) for n, t in FACT_FIELDS])
MEASURES = [n for n, t in FACT_FIELDS if isinstance(t, DoubleType)]
PROVENANCE = ("fullname", "capture_date", "valid_from", "valid_to")


def fact_columns(overrides: Mapping[str, Column]) -> list[Column]:
    """The 52 fact columns in order: an override when given, else a typed null.

    Overrides naming columns outside the schema are ignored.
    """
    out = []
    for name, dtype in FACT_FIELDS:
        value = overrides.get(name)
        col = F.lit(None).cast(dtype) if value is None else value.cast(dtype)
        out.append(col.alias(name))
    return out


def conform_facts(df: DataFrame, overrides: Mapping[str, Column] | None = None,
                  leading: Sequence[str] = (), trailing: Sequence[str] = ("line_no",)) -> DataFrame:
    """Project rows onto the fact schema.

    Columns of ``df`` that share a fact column's name are taken as they are
    (cast to the schema type); ``overrides`` win over them.  ``leading`` and
    ``trailing`` columns of ``df`` are kept around the 52 facts.  The
    projection is one SQL select list, parsed in the JVM in one call.
    """
    if overrides:
        df = df.withColumns({k: v for k, v in overrides.items() if k in FACT_TYPES})
    present = set(df.columns)

    def quoted(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    facts = [f"CAST({quoted(n) if n in present else 'NULL'} AS {t.simpleString()}) AS {quoted(n)}"
             for n, t in FACT_FIELDS]
    return df.selectExpr(*[quoted(c) for c in leading], *facts, *[quoted(c) for c in trailing])
